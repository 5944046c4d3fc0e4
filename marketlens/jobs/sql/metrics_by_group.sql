-- Accuracy and weighted F1 per run and category of the scored listing.
WITH s AS (
  SELECT run_id, id, label, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
),
cat AS (SELECT DISTINCT ON (id) id, coalesce(CommercialTypeName4, '__MISSING__') AS category FROM listings),
c AS (
  SELECT run_id, category, count(*) AS rows,
         count(*) FILTER (WHERE label = 0 AND predicted = 0) AS c00, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS c01,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS c10, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS c11
  FROM s JOIN cat USING (id) GROUP BY run_id, category
)
SELECT run_id, category, rows::BIGINT AS rows, (c00 + c11)::DOUBLE / rows AS accuracy,
  ((CASE WHEN 2 * c00 + c01 + c10 = 0 THEN 0.0 ELSE 2.0 * c00 / (2 * c00 + c01 + c10) END) * (c00 + c01)
 + (CASE WHEN 2 * c11 + c01 + c10 = 0 THEN 0.0 ELSE 2.0 * c11 / (2 * c11 + c01 + c10) END) * (c10 + c11)) / rows AS f1
FROM c
