-- Expected calibration error over 15 confidence bins per run.
WITH s AS (
  SELECT run_id, batch_no, label, logit, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
),
p AS (SELECT run_id, CASE WHEN predicted = label THEN 1.0 ELSE 0.0 END AS ok,
  greatest(1 / (1 + exp(-logit)), 1 - 1 / (1 + exp(-logit))) AS conf FROM s),
b AS (SELECT run_id, least(floor(conf * 15), 14) AS bin, count(*) AS n, avg(ok) AS acc, avg(conf) AS cf FROM p GROUP BY run_id, bin)
SELECT run_id, sum(n)::BIGINT AS rows, sum(n * abs(acc - cf)) / sum(n) AS ece FROM b GROUP BY run_id
