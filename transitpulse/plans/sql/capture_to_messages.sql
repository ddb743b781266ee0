-- Frames published as keyed JSON messages.
WITH l AS (
  SELECT capture_id, line_no, received_at, line,
         CASE WHEN starts_with(line, 'event:') THEN trim(substr(line, 7)) END AS name
  FROM sse_lines
), n AS (
  SELECT *, last_value(name IGNORE NULLS) OVER (PARTITION BY capture_id ORDER BY line_no
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event
  FROM l
), frames AS (
  SELECT capture_id, line_no, received_at, event, ltrim(substr(line, 6)) AS data
  FROM n
  WHERE starts_with(line, 'data:') AND event IS NOT NULL AND json_valid(ltrim(substr(line, 6)))
)
SELECT capture_id, line_no, CAST(CAST(floor(epoch_us(received_at) / 1000000) AS BIGINT) AS VARCHAR) AS key,
       CAST(json_object('event', event, 'data', data::JSON) AS VARCHAR) AS value
FROM frames
