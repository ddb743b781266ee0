-- Newest located observation of every vehicle, by updated_at then seq.
WITH obs AS (
  SELECT DISTINCT seq, id, updated_at, latitude, longitude, bearing, speed, current_status, label, route, trip
  FROM position_log
  WHERE event <> 'remove' AND id IS NOT NULL AND updated_at IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) AS rn FROM obs
)
SELECT id, seq, updated_at, latitude, longitude, bearing, speed, current_status, label, route, trip
FROM ranked WHERE rn = 1
