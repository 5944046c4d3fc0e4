-- Per-batch metrics averaged per run, weighted by batch rows and unweighted.
WITH s AS (
  SELECT run_id, batch_no, label, logit, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
),
b AS (
  SELECT run_id, batch_no, count(*) AS rows,
         avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) AS loss,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS c00, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS c01,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS c10, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS c11
  FROM s GROUP BY run_id, batch_no
),
m AS (
  SELECT run_id, rows, loss, (c00 + c11)::DOUBLE / rows AS accuracy,
    ((CASE WHEN c00 + c10 = 0 THEN 1.0 ELSE c00::DOUBLE / (c00 + c10) END) * (c00 + c01)
   + (CASE WHEN c01 + c11 = 0 THEN 1.0 ELSE c11::DOUBLE / (c01 + c11) END) * (c10 + c11)) / rows AS precision,
    (c00 + c11)::DOUBLE / rows AS recall,
    ((CASE WHEN 2 * c00 + c01 + c10 = 0 THEN 0.0 ELSE 2.0 * c00 / (2 * c00 + c01 + c10) END) * (c00 + c01)
   + (CASE WHEN 2 * c11 + c01 + c10 = 0 THEN 0.0 ELSE 2.0 * c11 / (2 * c11 + c01 + c10) END) * (c10 + c11)) / rows AS f1
  FROM b
),
l AS (SELECT run_id, rows, u.metric, u.value FROM m, LATERAL (VALUES ('loss', loss), ('accuracy', accuracy), ('precision', precision), ('recall', recall), ('f1', f1)) AS u(metric, value))
SELECT run_id, metric, count(*)::BIGINT AS batches, sum(value * rows) / sum(rows) AS weighted_mean, avg(value) AS unweighted_mean FROM l GROUP BY run_id, metric
