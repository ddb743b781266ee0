-- Records, rejects, positions, vehicles and delays per UTC hour, silent hours included.
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM feed_msgs
), t AS (
  SELECT *, try(decode(value)) AS txt FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS env FROM t
), acc AS (
  SELECT topic, "partition", "offset", "timestamp", env ->> '$.event' AS event,
         CASE json_type(env -> '$.data') WHEN 'ARRAY' THEN json_extract(env, '$.data[*]')
                                         WHEN 'OBJECT' THEN [env -> '$.data'] END AS elems
  FROM j WHERE json_type(env -> '$.event') = 'VARCHAR' AND (env ->> '$.event') IN ('reset', 'update', 'remove')
), el AS (
  SELECT topic, "partition", "offset", "timestamp", event,
         unnest(elems) AS e, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos
  FROM acc WHERE elems IS NOT NULL
), vp AS (
  SELECT topic, "partition", "offset", pos, "timestamp", event,
    CASE WHEN json_type(e -> '$.id') = 'VARCHAR' THEN e ->> '$.id' END AS id,
    CASE WHEN json_type(e -> '$.type') = 'VARCHAR' THEN e ->> '$.type' END AS type,
    CASE WHEN json_type(e -> '$.attributes.bearing') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(e ->> '$.attributes.bearing' AS DOUBLE) END AS bearing,
    CASE WHEN json_type(e -> '$.attributes.current_status') = 'VARCHAR'
         THEN e ->> '$.attributes.current_status' END AS current_status,
    CASE WHEN json_type(e -> '$.attributes.current_stop_sequence') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(e ->> '$.attributes.current_stop_sequence' AS INTEGER) END AS current_stop_sequence,
    CASE WHEN json_type(e -> '$.attributes.label') = 'VARCHAR' THEN e ->> '$.attributes.label' END AS label,
    CASE WHEN json_type(e -> '$.attributes.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(e ->> '$.attributes.latitude' AS DOUBLE) END AS latitude,
    CASE WHEN json_type(e -> '$.attributes.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(e ->> '$.attributes.longitude' AS DOUBLE) END AS longitude,
    CASE WHEN json_type(e -> '$.attributes.speed') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(e ->> '$.attributes.speed' AS DOUBLE) END AS speed,
    CASE WHEN json_type(e -> '$.attributes.updated_at') = 'VARCHAR'
         THEN try_cast(e ->> '$.attributes.updated_at' AS TIMESTAMPTZ) END AS updated_at,
    CASE WHEN json_type(e -> '$.relationships.route.data.id') = 'VARCHAR'
         THEN e ->> '$.relationships.route.data.id' END AS route,
    CASE WHEN json_type(e -> '$.relationships.stop.data.id') = 'VARCHAR'
         THEN e ->> '$.relationships.stop.data.id' END AS stop,
    CASE WHEN json_type(e -> '$.relationships.trip.data.id') = 'VARCHAR'
         THEN e ->> '$.relationships.trip.data.id' END AS trip
  FROM el WHERE json_type(e) = 'OBJECT'
), rejected AS (
  SELECT "timestamp" FROM j
  WHERE env IS NULL OR json_type(env -> '$.event') IS DISTINCT FROM 'VARCHAR'
     OR (env ->> '$.event') NOT IN ('reset', 'update', 'remove')
     OR coalesce(json_type(env -> '$.data') NOT IN ('OBJECT', 'ARRAY'), true)
), seen AS (
  SELECT epoch_us("timestamp") // 3600000000 AS h, id,
         CAST(floor((epoch_us("timestamp") - epoch_us(updated_at)) / 1000) AS BIGINT) AS ms
  FROM vp WHERE event <> 'remove'
), hours AS (
  SELECT unnest(range(min(epoch_us("timestamp")) // 3600000000, max(epoch_us("timestamp")) // 3600000000 + 1)) AS h FROM r
)
SELECT make_timestamptz(h * 3600000000) AS hour,
       (SELECT count(*) FROM r WHERE epoch_us("timestamp") // 3600000000 = h) AS records,
       (SELECT count(*) FROM rejected WHERE epoch_us("timestamp") // 3600000000 = h) AS rejects,
       (SELECT count(*) FROM seen WHERE seen.h = hours.h) AS positions,
       (SELECT count(DISTINCT id) FROM seen WHERE seen.h = hours.h) AS vehicles,
       (SELECT quantile_disc(ms, 0.5) FROM seen WHERE seen.h = hours.h) AS median_delay_ms,
       (SELECT quantile_disc(ms, 0.95) FROM seen WHERE seen.h = hours.h) AS p95_delay_ms
FROM hours
