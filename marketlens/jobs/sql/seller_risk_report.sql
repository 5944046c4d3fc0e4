-- Sellers ranked by smoothed counterfeit rate, then listing count, then seller id.
WITH g AS (SELECT avg(resolution::DOUBLE) AS g FROM listings),
s AS (
  SELECT coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS seller, count(*) AS rows,
         count(*) FILTER (WHERE resolution = 1) AS positives,
         count(*) FILTER (WHERE coalesce(CASE WHEN (lower(CAST(item_count_fake_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns90 END > 0, false)) AS fake_return_rows
  FROM listings GROUP BY 1
),
t AS (
  SELECT seller, rows, positives, positives::DOUBLE / rows AS positive_rate, fake_return_rows,
         (positives + 20.0 * g.g) / (rows + 20.0) AS seller_te
  FROM s, g
)
SELECT row_number() OVER (ORDER BY seller_te DESC, rows DESC, seller ASC)::BIGINT AS rank,
       seller, rows::BIGINT AS rows, positives::BIGINT AS positives, positive_rate,
       fake_return_rows::BIGINT AS fake_return_rows, seller_te
FROM t
