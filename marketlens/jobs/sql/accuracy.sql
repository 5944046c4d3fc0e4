-- Accuracy per run.
WITH s AS (
  SELECT run_id, batch_no, label, logit, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
),
c AS (
  SELECT run_id, count(*) AS rows,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS c00, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS c01,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS c10, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS c11
  FROM s GROUP BY run_id
)
SELECT run_id, rows::BIGINT AS rows, (c00 + c11)::DOUBLE / rows AS accuracy FROM c
