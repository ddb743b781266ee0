-- Every leg of every trip, keyed by the later point's seq.
WITH pts AS (
  SELECT DISTINCT seq, trip, updated_at, latitude, longitude
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
), legs AS (
  SELECT trip, seq, lag(seq) OVER w AS prev_seq,
         lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1,
         latitude AS lat2, longitude AS lon2
  FROM pts
  WINDOW w AS (PARTITION BY trip ORDER BY updated_at, seq)
), terms AS (
  SELECT *, pow(sin(radians(lat2 - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM legs WHERE prev_seq IS NOT NULL
)
SELECT trip, seq, prev_seq, lat1, lon1, lat2, lon2,
       round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) / 100 AS leg_km
FROM terms
