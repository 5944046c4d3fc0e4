-- Running mean and batch-weighted running mean within each epoch, phase and metric.
WITH c AS (
  SELECT run_id, epoch, step, phase, metric, value, n, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, phase, metric, epoch, step
                                 ORDER BY ts DESC, CASE WHEN value IS NULL THEN 0 WHEN (lower(CAST(value AS VARCHAR)) IN ('nan', '-nan')) THEN 2 ELSE 1 END DESC, value DESC) AS rn
    FROM run_metrics
  ) WHERE rn = 1
)
SELECT run_id, epoch, phase, metric, step, value,
  avg(value) OVER w AS running_mean,
  sum(value * n) OVER w / sum(CASE WHEN value IS NOT NULL THEN n END) OVER w AS running_weighted_mean
FROM c
WINDOW w AS (PARTITION BY run_id, epoch, phase, metric ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
