-- Improvement, epochs since improvement and stopping epoch per run (patience 10).
WITH c AS (
  SELECT run_id, epoch, step, phase, metric, value, n, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, phase, metric, epoch, step
                                 ORDER BY ts DESC, CASE WHEN value IS NULL THEN 0 WHEN (lower(CAST(value AS VARCHAR)) IN ('nan', '-nan')) THEN 2 ELSE 1 END DESC, value DESC) AS rn
    FROM run_metrics
  ) WHERE rn = 1
),
h AS (
  SELECT run_id, epoch,
    avg(CASE WHEN metric = 'loss' AND phase = 'train' THEN value END) AS loss_train,
    avg(CASE WHEN metric = 'loss' AND phase = 'valid' THEN value END) AS loss_valid,
    avg(CASE WHEN metric = 'accuracy' AND phase = 'train' THEN value END) AS accuracy_train,
    avg(CASE WHEN metric = 'accuracy' AND phase = 'valid' THEN value END) AS accuracy_valid,
    avg(CASE WHEN metric = 'precision' AND phase = 'train' THEN value END) AS precision_train,
    avg(CASE WHEN metric = 'precision' AND phase = 'valid' THEN value END) AS precision_valid,
    avg(CASE WHEN metric = 'recall' AND phase = 'train' THEN value END) AS recall_train,
    avg(CASE WHEN metric = 'recall' AND phase = 'valid' THEN value END) AS recall_valid,
    avg(CASE WHEN metric = 'f1' AND phase = 'train' THEN value END) AS f1_train,
    avg(CASE WHEN metric = 'f1' AND phase = 'valid' THEN value END) AS f1_valid
  FROM c GROUP BY run_id, epoch
),
a AS (
  SELECT run_id, epoch, loss_valid,
    CASE WHEN loss_valid IS NULL OR (lower(CAST(loss_valid AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE loss_valid END AS v,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn
  FROM h
),
b AS (
  SELECT *, min(v) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM a
),
i AS (SELECT *, coalesce(v IS NOT NULL AND (best IS NULL OR v < best), false) AS improved FROM b),
s AS (
  SELECT *, CAST(rn - coalesce(max(CASE WHEN improved THEN rn END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS since_improvement
  FROM i
),
o AS (
  SELECT *, since_improvement > 10 AS over_p,
    coalesce(max(CASE WHEN since_improvement > 10 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS over_before
  FROM s
)
SELECT run_id, epoch, loss_valid, improved, since_improvement, over_p AND over_before = 0 AS stops FROM o
