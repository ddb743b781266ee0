-- Usable positions and their vehicles per web map tile, zoom 0 to 18.
WITH quality AS (
{{position_quality}}
), clean AS (
  SELECT DISTINCT l.seq, l.id, l.latitude AS lat, l.longitude AS lon
  FROM position_log l JOIN quality q ON q.seq = l.seq AND q.reason IS NULL
), shares AS (
  SELECT id, (lon + 180) / 360 AS x,
         CASE WHEN lat > -89 THEN (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 ELSE 1 END AS y
  FROM clean
), placed AS (
  SELECT CAST(z AS INT) AS zoom, id,
         greatest(0, least(floor(x * pow(2, z)), pow(2, z) - 1)) AS x, greatest(0, least(floor(y * pow(2, z)), pow(2, z) - 1)) AS y
  FROM shares, range(19) AS zooms(z)
)
SELECT zoom, CAST(x AS BIGINT) AS x, CAST(y AS BIGINT) AS y, count(*) AS positions, count(DISTINCT id) AS vehicles
FROM placed GROUP BY ALL
