-- Distance per snapshot file and trip over its lines in order.
WITH t AS (
  SELECT file_name, line_no, trip,
         CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN CAST(trim(latitude, E' \t\n\r\f\x0b') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN CAST(trim(longitude, E' \t\n\r\f\x0b') AS DOUBLE) END AS longitude
  FROM count_snapshots
), pts AS (
  SELECT * FROM t WHERE trip IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
), legs AS (
  SELECT file_name, trip, latitude AS lat2, longitude AS lon2,
         lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1
  FROM pts WINDOW w AS (PARTITION BY file_name, trip ORDER BY line_no)
), terms AS (
  SELECT file_name, trip, pow(sin(radians(lat2 - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM legs WHERE lat1 IS NOT NULL
), totals AS (
  SELECT file_name, trip,
         sum(CAST(round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) AS BIGINT)) AS h
  FROM terms GROUP BY file_name, trip
)
SELECT file_name, trip, CAST(h AS DOUBLE) / 100 AS total_distance_km FROM totals WHERE h <> 0
