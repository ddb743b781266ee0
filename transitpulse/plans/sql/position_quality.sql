-- The first reason against each observation's fix, if any.
WITH obs AS (
  SELECT DISTINCT seq, id, epoch_us(updated_at) AS t, latitude AS lat, longitude AS lon
  FROM position_log WHERE event <> 'remove'
), faults AS (
  SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_fix'
                 WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'out_of_range'
                 WHEN lat = 0 AND lon = 0 THEN 'zero_fix' END AS fault
  FROM obs
), pairs AS (
  SELECT *, lag(lat) OVER w AS lat1, lag(lon) OVER w AS lon1, greatest((t - lag(t) OVER w) / 1000000.0, 1) AS taken
  FROM faults WHERE fault IS NULL AND id IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY t, seq)
), terms AS (
  SELECT *, pow(sin(radians(lat - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat)) * pow(sin(radians(lon - lon1) / 2), 2) AS a
  FROM pairs
), speeds AS (
  SELECT seq, id, t, 12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 3600 / taken AS kmh FROM terms
), jumps AS (
  SELECT seq, kmh > 200 AND lead(kmh) OVER (PARTITION BY id ORDER BY t, seq) > 200 AS jump FROM speeds
)
SELECT seq, coalesce(fault, CASE WHEN jump THEN 'jump' END) AS reason FROM faults LEFT JOIN jumps USING (seq)
