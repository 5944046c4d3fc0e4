-- Runs ranked by best validation loss.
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
t AS (
  SELECT run_id, epoch, loss_valid,
    CAST(row_number() OVER (PARTITION BY run_id ORDER BY
      CASE WHEN loss_valid IS NULL OR (lower(CAST(loss_valid AS VARCHAR)) IN ('nan', '-nan')) THEN 1 ELSE 0 END,
      CASE WHEN loss_valid IS NULL OR (lower(CAST(loss_valid AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE loss_valid END, epoch) AS INTEGER) AS rank
  FROM h
),
d AS (SELECT run_id, max(CASE WHEN (lower(CAST(value AS VARCHAR)) IN ('nan', '-nan')) THEN 1 ELSE 0 END) AS nan FROM c GROUP BY run_id),
r AS (
  SELECT h0.run_id, CAST(count(*) AS INTEGER) AS epochs FROM h h0 GROUP BY h0.run_id
),
j AS (
  SELECT r.run_id, r.epochs, t.epoch AS best_epoch, t.loss_valid AS best_loss_valid, h.accuracy_valid, d.nan = 1 AS diverged
  FROM r JOIN t ON r.run_id = t.run_id AND t.rank = 1
  LEFT JOIN h ON h.run_id = t.run_id AND h.epoch = t.epoch
  LEFT JOIN d ON d.run_id = r.run_id
)
SELECT CAST(row_number() OVER (ORDER BY
    CASE WHEN best_loss_valid IS NULL OR (lower(CAST(best_loss_valid AS VARCHAR)) IN ('nan', '-nan')) THEN 1 ELSE 0 END,
    CASE WHEN best_loss_valid IS NULL OR (lower(CAST(best_loss_valid AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE best_loss_valid END, run_id) AS INTEGER) AS rank,
  run_id, epochs, CAST(best_epoch AS INTEGER) AS best_epoch, best_loss_valid, accuracy_valid, diverged
FROM j
