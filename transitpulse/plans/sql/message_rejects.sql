-- Records that give no position, with the first reason that applies.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_msgs
), t AS (
  SELECT *, try(decode(value)) AS txt FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS env FROM t
), c AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN env IS NULL THEN 'malformed'
              WHEN json_type(env -> '$.event') IS DISTINCT FROM 'VARCHAR'
                   OR (env ->> '$.event') NOT IN ('reset', 'update', 'remove') THEN 'unknown_event'
              WHEN coalesce(json_type(env -> '$.data') NOT IN ('OBJECT', 'ARRAY'), true) THEN 'bad_payload'
         END AS reason
  FROM j
)
SELECT * FROM c WHERE reason IS NOT NULL
