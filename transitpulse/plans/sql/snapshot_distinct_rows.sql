-- Distinct snapshot rows over the four text fields.
SELECT DISTINCT trip, longitude, latitude, count FROM count_snapshots
