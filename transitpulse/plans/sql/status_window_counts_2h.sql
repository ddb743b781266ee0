-- Observations per status in 2 h windows starting every hour.
WITH obs AS (
  SELECT DISTINCT seq, "timestamp" AS ts, current_status FROM position_log WHERE event <> 'remove'
), w AS (
  SELECT current_status AS id,
         CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600 - k * 3600 AS s
  FROM obs, (VALUES (0), (1)) AS t(k)
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 7200) AS window_end,
       CAST(count(*) AS BIGINT) AS count
FROM w GROUP BY id, s
