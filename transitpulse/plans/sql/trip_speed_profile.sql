-- Speeds implied by the legs of each trip, vehicle and service date: distance over time between fixes.
WITH pts AS (
  SELECT DISTINCT seq, trip, id, CAST(timezone('UTC', updated_at) AS DATE) AS service_date,
         updated_at, latitude, longitude
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND id IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
), legs AS (
  SELECT trip, id, service_date, latitude AS lat2, longitude AS lon2, updated_at AS t2,
         lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1, lag(updated_at) OVER w AS t1
  FROM pts
  WINDOW w AS (PARTITION BY trip, id, service_date ORDER BY updated_at, seq)
), terms AS (
  SELECT trip, id, service_date, (epoch_us(t2) - epoch_us(t1)) / 1000000.0 AS gap,
         pow(sin(radians(lat2 - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM legs WHERE lat1 IS NOT NULL
), measured AS (
  SELECT trip, id, service_date, gap, CAST(round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) AS BIGINT) AS h
  FROM terms
), per_trip AS (
  SELECT trip, id, service_date, CAST(count(*) AS BIGINT) AS n_legs, sum(h) AS h, sum(gap) AS duration_s,
         max(CASE WHEN gap > 0 THEN (h / 100.0) * 3600 / gap END) AS max_leg_speed_kmh
  FROM measured GROUP BY trip, id, service_date
)
SELECT trip, id, service_date, n_legs, CAST(h AS DOUBLE) / 100 AS total_distance_km, CAST(duration_s AS DOUBLE) AS duration_s,
       CASE WHEN duration_s > 0 THEN (CAST(h AS DOUBLE) / 100) * 3600 / duration_s END AS avg_speed_kmh,
       CAST(max_leg_speed_kmh AS DOUBLE) AS max_leg_speed_kmh
FROM per_trip
