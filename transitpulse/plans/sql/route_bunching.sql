-- Runs of minutes in which two vehicles of one route are at most 0.5 km apart.
WITH fixes AS (
  SELECT DISTINCT seq, route, id, latitude AS lat, longitude AS lon, updated_at, epoch_us(updated_at) // 60000000 AS m
  FROM position_log
  WHERE event <> 'remove' AND id IS NOT NULL AND route IS NOT NULL AND updated_at IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
), last AS (
  SELECT * FROM fixes QUALIFY row_number() OVER (PARTITION BY route, id, m ORDER BY updated_at DESC, seq DESC) = 1
), terms AS (
  SELECT a.route, a.id AS id_a, b.id AS id_b, a.m,
         pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2) AS h
  FROM last a JOIN last b ON a.route = b.route AND a.m = b.m AND a.id < b.id
), close AS (
  SELECT *, round_even(12742 * atan2(sqrt(h), sqrt(greatest(1 - h, 0))) * 100, 0) / 100 AS km FROM terms
), runs AS (
  SELECT *, m - row_number() OVER (PARTITION BY route, id_a, id_b ORDER BY m) AS run FROM close WHERE km <= 0.5
)
SELECT route, id_a, id_b, make_timestamptz(min(m) * 60000000) AS start_minute,
       make_timestamptz(max(m) * 60000000) AS end_minute, count(*) AS minutes, min(km) AS min_distance_km
FROM runs GROUP BY route, id_a, id_b, run
