-- Observations per trip and exact position.
WITH obs AS (SELECT DISTINCT seq, trip, longitude, latitude FROM position_log WHERE event <> 'remove')
SELECT trip, longitude, latitude, CAST(count(*) AS BIGINT) AS count
FROM obs GROUP BY trip, longitude, latitude
