-- Observations per status in 30 s windows starting every 15 s.
WITH obs AS (
  SELECT DISTINCT seq, "timestamp" AS ts, current_status FROM position_log WHERE event <> 'remove'
), w AS (
  SELECT current_status AS id,
         CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15000000 - k * 15000000 AS s
  FROM obs, (VALUES (0), (1)) AS t(k)
)
SELECT id, to_timestamp(s // 1000000) AS window_start, to_timestamp((s + 30000000) // 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY id, s
