-- Event name and data JSON of each distinct record; malformed values give nulls.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_msgs
), t AS (
  SELECT *, try(decode(value)) AS txt FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS env FROM t
)
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN json_type(env -> '$.event') <> 'NULL' THEN env ->> '$.event' END AS event,
       CASE WHEN json_type(env -> '$.data') <> 'NULL' THEN CAST(env -> '$.data' AS VARCHAR) END AS data
FROM j
