-- Mean binary cross-entropy of logits per run.
WITH s AS (
  SELECT run_id, batch_no, label, logit, CASE WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
  FROM predictions WHERE label IS NOT NULL AND NOT (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan'))
)
SELECT run_id, count(*)::BIGINT AS rows, avg(greatest(logit, 0) - logit * label + ln(1 + exp(-abs(logit)))) AS loss FROM s GROUP BY run_id
