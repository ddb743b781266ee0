-- Distinct trips of all snapshots.
SELECT DISTINCT trip FROM count_snapshots
