-- Per run: the threshold with the greatest F1, its measures, and the AUC by comparing all pairs.
WITH u AS (
  SELECT run_id, logit, label = 1 AS positive FROM predictions
  WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
),
n AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE positive) AS positives FROM u GROUP BY run_id),
t AS (
  SELECT z.run_id, z.logit AS threshold, count(*) AS flagged, count(*) FILTER (WHERE u.positive) AS found
  FROM (SELECT DISTINCT run_id, logit FROM u) z JOIN u ON u.run_id = z.run_id AND u.logit >= z.logit GROUP BY ALL
),
b AS (
  SELECT n.*, threshold, found::DOUBLE / flagged AS precision, found::DOUBLE / positives AS recall,
         2.0::DOUBLE * found / (flagged + positives) AS f1
  FROM t JOIN n USING (run_id)
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
),
a AS (
  SELECT p.run_id, avg(CASE WHEN p.logit > q.logit THEN 1.0 WHEN p.logit = q.logit THEN 0.5 ELSE 0.0 END) AS auc
  FROM u p JOIN u q ON p.run_id = q.run_id AND p.positive AND NOT q.positive GROUP BY p.run_id
)
SELECT run_id, rows, positives, auc, CASE WHEN positives > 0 THEN threshold END AS threshold,
       CASE WHEN positives > 0 THEN precision END AS precision, CASE WHEN positives > 0 THEN recall END AS recall,
       CASE WHEN positives > 0 THEN f1 END AS f1
FROM b LEFT JOIN a USING (run_id)
