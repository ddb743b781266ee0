-- Position history with each seq once.
SELECT DISTINCT * FROM position_log
