-- Seeded 90/10 split with exact per-class quotas; rows ranked by md5('123:' || id) within a class.
WITH n AS (SELECT count(*) AS n FROM listings),
k AS (SELECT resolution, count(*) AS nc FROM listings GROUP BY resolution),
q0 AS (
  SELECT resolution, nc, (n.n - ceil(0.1 * n.n)) * nc / n.n AS ex, floor((n.n - ceil(0.1 * n.n)) * nc / n.n) AS fl,
         n.n - ceil(0.1 * n.n) AS t
  FROM k, n
),
q1 AS (
  SELECT *, row_number() OVER (ORDER BY ex - fl DESC, resolution) AS rr,
         t - sum(fl) OVER () AS left_over
  FROM q0
),
q AS (SELECT resolution, fl + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS quota FROM q1),
r AS (
  SELECT id, resolution,
         row_number() OVER (PARTITION BY resolution ORDER BY md5('123:' || CAST(id AS VARCHAR)), id) - 1 AS pos
  FROM listings
)
SELECT r.id, r.resolution, CASE WHEN r.pos < q.quota THEN 'train' ELSE 'valid' END AS part
FROM r JOIN q USING (resolution)
