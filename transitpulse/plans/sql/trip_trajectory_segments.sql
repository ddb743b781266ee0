-- Each trip's points in (updated_at, seq) order, per 5-minute segment of updated_at.
WITH pts AS (
  SELECT DISTINCT seq, trip, updated_at, latitude, longitude,
         CAST(floor(epoch_us(updated_at) / 300000000) AS BIGINT) AS s
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
)
SELECT trip, to_timestamp(s * 300) AS segment_start,
       list({'updated_at': updated_at, 'seq': seq, 'latitude': latitude, 'longitude': longitude}
            ORDER BY updated_at, seq) AS points
FROM pts GROUP BY trip, s
