-- 30 s / 15 s status counts of windows that ended before 2026-03-16 00:00 UTC.
WITH obs AS (
  SELECT DISTINCT seq, "timestamp" AS ts, current_status FROM position_log WHERE event <> 'remove'
), w AS (
  SELECT current_status AS id,
         CAST(floor(epoch_us(ts) / 15000000) AS BIGINT) * 15 - k * 15 AS s
  FROM obs, (VALUES (0), (1)) AS t(k)
), counts AS (
  SELECT id, s, CAST(count(*) AS BIGINT) AS count FROM w GROUP BY id, s
)
SELECT id, to_timestamp(s) AS window_start, to_timestamp(s + 30) AS window_end, count
FROM counts WHERE to_timestamp(s + 30) < TIMESTAMPTZ '2026-03-16 00:00:00+00'
