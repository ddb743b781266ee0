-- Observations, bad fixes, vehicles, trips, distance and bunchings per route and UTC day.
WITH quality AS (
{{position_quality}}
), bunching AS (
{{route_bunching}}
), obs AS (
  SELECT DISTINCT l.seq, l.route, l.id, l.trip, epoch_us(l.updated_at) AS t, l.latitude AS lat, l.longitude AS lon, q.reason,
         CAST(make_timestamp(epoch_us(l.updated_at)) AS DATE) AS service_date
  FROM position_log l JOIN quality q USING (seq)
  WHERE l.event <> 'remove' AND l.route IS NOT NULL AND l.updated_at IS NOT NULL
), pairs AS (
  SELECT route, service_date, lat, lon, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1
  FROM obs WHERE reason IS NULL AND id IS NOT NULL AND trip IS NOT NULL
  WINDOW w AS (PARTITION BY route, service_date, trip, id ORDER BY t, seq)
), terms AS (
  SELECT route, service_date, pow(sin(radians(lat - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat)) * pow(sin(radians(lon - lon1) / 2), 2) AS a
  FROM pairs WHERE lat1 IS NOT NULL
), driven AS (
  SELECT route, service_date, sum(CAST(round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) AS BIGINT)) AS h
  FROM terms GROUP BY ALL
), bunched AS (
  SELECT route, CAST(make_timestamp(epoch_us(start_minute)) AS DATE) AS service_date, count(*) AS n FROM bunching GROUP BY ALL
), counts AS (
  SELECT route, service_date, count(*) AS observations, count(reason) AS bad_fixes,
         count(DISTINCT id) AS vehicles, count(DISTINCT trip) AS trips
  FROM obs GROUP BY ALL
)
SELECT c.*, CAST(coalesce(h, 0) AS DOUBLE) / 100 AS distance_km, coalesce(n, 0) AS bunchings
FROM counts c LEFT JOIN driven USING (route, service_date) LEFT JOIN bunched USING (route, service_date)
