-- Steps per second between consecutive step events of a run and phase.
WITH c AS (
  SELECT run_id, epoch, step, phase, metric, value, n, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, phase, metric, epoch, step
                                 ORDER BY ts DESC, CASE WHEN value IS NULL THEN 0 WHEN (lower(CAST(value AS VARCHAR)) IN ('nan', '-nan')) THEN 2 ELSE 1 END DESC, value DESC) AS rn
    FROM run_metrics
  ) WHERE rn = 1
),
e AS (SELECT run_id, phase, step, min(ts) AS ts FROM c GROUP BY run_id, phase, step),
l AS (SELECT *, lag(ts) OVER (PARTITION BY run_id, phase ORDER BY step) AS prev FROM e)
SELECT run_id, phase, step, timezone('UTC', ts) AS ts,
  CASE WHEN step <> 0 AND prev IS NOT NULL AND (epoch_us(ts) - epoch_us(prev)) > 0 THEN 1.0 / ((epoch_us(ts) - epoch_us(prev)) / 1e6) END AS steps_per_sec
FROM l
