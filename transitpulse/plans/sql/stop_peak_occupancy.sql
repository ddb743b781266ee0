-- The most vehicles standing at each stop at one instant, counted anew at every arrival.
WITH obs AS (
  SELECT DISTINCT seq, id, epoch_us(updated_at) AS t, CASE WHEN current_status = 'STOPPED_AT' THEN stop END AS stop
  FROM position_log WHERE event <> 'remove' AND id IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(stop IS DISTINCT FROM lag(stop) OVER w OR t - lag(t) OVER w > 600000000, true) AS starts
  FROM obs WINDOW w AS (PARTITION BY id ORDER BY t, seq)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS run FROM marked
), stays AS (
  SELECT stop, id, run, min(t) AS a, max(t) AS b FROM numbered WHERE stop IS NOT NULL GROUP BY stop, id, run
), held AS (
  SELECT x.stop, x.a, count(DISTINCT y.id) AS vehicles
  FROM (SELECT DISTINCT stop, a FROM stays) x JOIN stays y ON y.stop = x.stop AND x.a BETWEEN y.a AND y.b GROUP BY x.stop, x.a
), peaks AS (
  SELECT stop, vehicles, a, row_number() OVER (PARTITION BY stop ORDER BY vehicles DESC, a) AS n FROM held
)
SELECT stop, (SELECT count(*) FROM stays s WHERE s.stop = p.stop) AS stays, vehicles, make_timestamptz(a) AS peak_at
FROM peaks p WHERE n = 1
