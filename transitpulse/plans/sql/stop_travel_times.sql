-- Travel times between consecutive stops by UTC hour of passing the first.
WITH obs AS (
  SELECT DISTINCT seq, id, trip, stop, epoch_us(updated_at) AS t
  FROM position_log
  WHERE event <> 'remove' AND id IS NOT NULL AND trip IS NOT NULL AND stop IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(t - lag(t) OVER w > 3600000000, true) AS new_run, lag(stop) OVER w AS before
  FROM obs WINDOW w AS (PARTITION BY id, trip ORDER BY t, seq)
), numbered AS (
  SELECT *, sum(CAST(new_run AS INT)) OVER w AS run, sum(CAST(new_run OR before <> stop AS INT)) OVER w AS visit
  FROM marked WINDOW w AS (PARTITION BY id, trip ORDER BY t, seq ROWS UNBOUNDED PRECEDING)
), visits AS (
  SELECT id, trip, run, visit, stop, max(t) AS passed FROM numbered GROUP BY id, trip, run, visit, stop
), hops AS (
  SELECT stop AS from_stop, lead(stop) OVER w AS to_stop, CAST(passed // 3600000000 % 24 AS INT) AS hour,
         (lead(passed) OVER w - passed) // 1000000 AS s
  FROM visits WINDOW w AS (PARTITION BY id, trip, run ORDER BY visit)
)
SELECT from_stop, to_stop, hour, count(*) AS hops,
       list_sort(list(s))[(count(*) + 1) // 2] AS median_s, list_sort(list(s))[(count(*) * 9 + 9) // 10] AS p90_s
FROM hops WHERE to_stop IS NOT NULL GROUP BY from_stop, to_stop, hour
