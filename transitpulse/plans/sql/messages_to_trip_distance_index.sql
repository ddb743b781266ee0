-- Distance per trip and UTC service day from the decoded stream.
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
)
, legs AS (
  SELECT trip, CAST(make_timestamp(epoch_us(updated_at)) AS DATE) AS service_date, latitude AS lat2, longitude AS lon2,
         lag(latitude) OVER w AS lat1, lag(longitude) OVER w AS lon1
  FROM vp
  WHERE event <> 'remove' AND trip IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND updated_at IS NOT NULL
  WINDOW w AS (PARTITION BY trip, epoch_us(updated_at) // 86400000000 ORDER BY updated_at, "partition", "offset", pos, topic)
), terms AS (
  SELECT trip, service_date, pow(sin(radians(lat2 - lat1) / 2), 2)
       + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2) AS a
  FROM legs WHERE lat1 IS NOT NULL
), totals AS (
  SELECT trip, service_date, sum(CAST(round_even(12742 * atan2(sqrt(a), sqrt(greatest(1 - a, 0))) * 100, 0) AS BIGINT)) AS h
  FROM terms GROUP BY trip, service_date
)
SELECT trip, service_date, CAST(h AS DOUBLE) / 100 AS total_distance_km FROM totals WHERE h <> 0
