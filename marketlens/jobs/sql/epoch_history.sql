-- One row per run and epoch with each metric's epoch mean per phase.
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
)
SELECT *, epoch = max(epoch) OVER (PARTITION BY run_id) AS latest FROM h
