-- Position history after an encode/decode round trip: reset and update rows
-- unchanged, remove rows keep only their identity.
SELECT DISTINCT seq, "timestamp", event, id, type,
       CASE WHEN event <> 'remove' THEN bearing END AS bearing,
       CASE WHEN event <> 'remove' THEN current_status END AS current_status,
       CASE WHEN event <> 'remove' THEN current_stop_sequence END AS current_stop_sequence,
       CASE WHEN event <> 'remove' THEN label END AS label,
       CASE WHEN event <> 'remove' THEN latitude END AS latitude,
       CASE WHEN event <> 'remove' THEN longitude END AS longitude,
       CASE WHEN event <> 'remove' THEN [longitude, latitude] ELSE [NULL, NULL]::DOUBLE[] END AS coordinates,
       CASE WHEN event <> 'remove' THEN speed END AS speed,
       CASE WHEN event <> 'remove' THEN updated_at END AS updated_at,
       CASE WHEN event <> 'remove' THEN route END AS route,
       CASE WHEN event <> 'remove' THEN stop END AS stop,
       CASE WHEN event <> 'remove' THEN trip END AS trip
FROM position_log
WHERE event IN ('reset', 'update', 'remove')
