-- Position documents: doc_id is seq, coordinates only when both parts exist.
SELECT DISTINCT CAST(seq AS VARCHAR) AS doc_id, "timestamp", event, id, type, bearing, current_status,
       current_stop_sequence, label, latitude, longitude,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN [longitude, latitude] END AS coordinates,
       speed, updated_at, route, stop, trip
FROM position_log
