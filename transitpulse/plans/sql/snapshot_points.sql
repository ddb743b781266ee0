-- Typed points: rows with a trip whose coordinates are finite decimal numbers.
WITH t AS (
  SELECT file_name, line_no, trip,
         CASE WHEN regexp_full_match(latitude, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN CAST(trim(latitude, E' \t\n\r\f\x0b') AS DOUBLE) END AS latitude,
         CASE WHEN regexp_full_match(longitude, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*')
              THEN CAST(trim(longitude, E' \t\n\r\f\x0b') AS DOUBLE) END AS longitude
  FROM count_snapshots
)
SELECT * FROM t
WHERE trip IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
