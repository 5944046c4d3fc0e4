-- Probabilities and predicted classes of every score.
SELECT run_id, id, logit,
       CASE WHEN (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan')) THEN 'NaN'::DOUBLE WHEN logit >= 0 THEN 1 / (1 + exp(-logit)) ELSE exp(logit) / (1 + exp(logit)) END AS probability,
       CASE WHEN (lower(CAST(logit AS VARCHAR)) IN ('nan', '-nan')) THEN 0 WHEN logit > 0 THEN 1 ELSE 0 END AS predicted
FROM predictions
