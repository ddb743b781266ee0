-- Each trip's points in (updated_at, seq) order.
WITH pts AS (
  SELECT DISTINCT seq, trip, updated_at, latitude, longitude
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
)
SELECT trip,
       list({'updated_at': updated_at, 'seq': seq, 'latitude': latitude, 'longitude': longitude}
            ORDER BY updated_at, seq) AS points,
       CAST(count(*) AS BIGINT) AS n_points
FROM pts GROUP BY trip
