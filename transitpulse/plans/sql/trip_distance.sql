-- Distance per trip from position history: legs between consecutive points
-- (updated_at, seq order), each rounded to whole hundredths of a km.
WITH pts AS (
  SELECT DISTINCT seq, trip, updated_at, latitude, longitude
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
), legs AS (
  SELECT trip, latitude AS lat2, longitude AS lon2,
         lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1
  FROM pts
  WINDOW w AS (PARTITION BY trip ORDER BY updated_at, seq)
), terms AS (
  SELECT trip, pow(sin(radians(lat2 - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM legs WHERE lat1 IS NOT NULL
), totals AS (
  SELECT trip, sum(CAST(round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) AS BIGINT)) AS h
  FROM terms GROUP BY trip
)
SELECT trip, CAST(h AS DOUBLE) / 100 AS total_distance_km FROM totals WHERE h <> 0
