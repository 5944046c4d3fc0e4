-- Isotonic regression as greatest least shares over all ranges of labelled logits.
WITH scores AS (
    SELECT DISTINCT ON (run_id, id) run_id, id, logit, label FROM predictions
    WHERE lower(CAST(logit AS VARCHAR)) NOT IN ('nan', '-nan')
), counts AS (
    SELECT run_id, logit, count(*) FILTER (WHERE label = 1) AS positives, count(*) AS n
    FROM scores WHERE label IS NOT NULL GROUP BY run_id, logit
), sums AS (
    SELECT run_id, logit, positives, n, sum(positives) OVER w AS p, sum(n) OVER w AS m
    FROM counts WINDOW w AS (PARTITION BY run_id ORDER BY logit)
), least_shares AS (
    SELECT a.run_id, a.logit AS a, b.logit AS b,
           min((b.p - a.p + a.positives) / (b.m - a.m + a.n)) OVER (PARTITION BY a.run_id, a.logit ORDER BY b.logit DESC) AS share
    FROM sums a JOIN sums b ON a.run_id = b.run_id AND a.logit <= b.logit
), fits AS (
    SELECT run_id, b AS logit, max(share) AS fit FROM least_shares GROUP BY run_id, b
)
SELECT s.run_id, s.id, s.logit, s.label,
       coalesce(max(f.fit) FILTER (WHERE f.logit <= s.logit), min(f.fit)) AS calibrated
FROM scores s LEFT JOIN fits f ON f.run_id = s.run_id
GROUP BY s.run_id, s.id, s.logit, s.label
