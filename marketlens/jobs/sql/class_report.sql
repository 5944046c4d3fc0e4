-- Precision, recall and F1 per run and class of rounded logits.
WITH u AS (
  SELECT run_id, label::BIGINT AS y, round_even(logit, 0)::BIGINT AS p FROM predictions
  WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan')) AND logit BETWEEN -1e15 AND 1e15
),
k AS (SELECT run_id, y AS class FROM u UNION SELECT run_id, p FROM u),
c AS (
  SELECT run_id, class, count(*) FILTER (WHERE y = class) AS support, count(*) FILTER (WHERE p = class) AS predicted_rows,
         count(*) FILTER (WHERE y = class AND p = class) AS correct
  FROM k JOIN u USING (run_id) GROUP BY run_id, class
)
SELECT run_id, class, support, predicted_rows, correct,
       CASE WHEN predicted_rows = 0 THEN 1.0 ELSE correct::DOUBLE / predicted_rows END AS precision,
       CASE WHEN support = 0 THEN 1.0 ELSE correct::DOUBLE / support END AS recall,
       2.0::DOUBLE * correct / (support + predicted_rows) AS f1
FROM c
