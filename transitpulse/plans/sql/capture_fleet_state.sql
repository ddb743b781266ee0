-- Vehicles in service at the end of each capture: events replayed as a change log.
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
, acc AS (
  SELECT capture_id, line_no, received_at AS "timestamp", event,
         CASE json_type(data::JSON) WHEN 'ARRAY' THEN json_extract(data::JSON, '$[*]')
                                    WHEN 'OBJECT' THEN [data::JSON] END AS elems
  FROM frames WHERE event IN ('reset', 'update', 'remove')
), el AS (
  SELECT capture_id, line_no, "timestamp", event,
         unnest(elems) AS e, CAST(generate_subscripts(elems, 1) - 1 AS INTEGER) AS pos
  FROM acc WHERE elems IS NOT NULL
), vp AS (
  SELECT capture_id, line_no, pos, "timestamp", event,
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
), resets AS (
  SELECT capture_id, max(line_no) AS last_reset FROM frames
  WHERE event = 'reset' AND json_type(data::JSON) IN ('ARRAY', 'OBJECT') GROUP BY capture_id
), since AS (
  SELECT vp.* FROM vp LEFT JOIN resets USING (capture_id)
  WHERE id IS NOT NULL AND line_no >= coalesce(last_reset, 0)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY capture_id, id ORDER BY line_no DESC, pos DESC) AS age FROM since
)
SELECT capture_id, line_no, pos, "timestamp", event, id, type, bearing, current_status,
       current_stop_sequence, label, latitude, longitude, [longitude, latitude] AS coordinates, speed,
       updated_at, route, stop, trip
FROM ranked WHERE age = 1 AND event <> 'remove'
