-- Runs of consecutive STOPPED_AT observations at one stop within a trip, vehicle and service date.
WITH obs AS (
  SELECT DISTINCT trip, id, CAST(timezone('UTC', updated_at) AS DATE) AS service_date, seq, updated_at, current_status, stop
  FROM position_log
  WHERE event <> 'remove' AND trip IS NOT NULL AND id IS NOT NULL AND updated_at IS NOT NULL
), marked AS (
  SELECT *, CASE WHEN current_status = 'STOPPED_AT' AND stop IS NOT NULL THEN stop END AS at_stop,
         row_number() OVER (PARTITION BY trip, id, service_date ORDER BY updated_at, seq) AS n_ride
  FROM obs
), stopped AS (
  SELECT *, n_ride - row_number() OVER (PARTITION BY trip, id, service_date, at_stop ORDER BY updated_at, seq) AS run
  FROM marked WHERE at_stop IS NOT NULL
)
SELECT trip, id, service_date, at_stop AS stop, min(updated_at) AS arrived_at, max(updated_at) AS departed_at,
       CAST((epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 1000000.0 AS DOUBLE) AS dwell_s,
       CAST(count(*) AS BIGINT) AS n_obs
FROM stopped GROUP BY trip, id, service_date, at_stop, run
