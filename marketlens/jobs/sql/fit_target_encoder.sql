-- Smoothed target encoding (weight 20) of brand, seller and category values.
WITH v AS (
  SELECT resolution,
         trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name,
         coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS SellerID,
         coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4
  FROM listings
),
g AS (SELECT avg(resolution::DOUBLE) AS g FROM v),
u AS (
  SELECT 'brand_name' AS "column", brand_name AS value, resolution FROM v
  UNION ALL SELECT 'SellerID', SellerID, resolution FROM v
  UNION ALL SELECT 'CommercialTypeName4', CommercialTypeName4, resolution FROM v
)
SELECT "column", value, count(*)::BIGINT AS n,
       (sum(resolution)::DOUBLE + 20.0 * any_value(g.g)) / (count(*) + 20.0) AS encoded,
       any_value(g.g) AS global_mean
FROM u, g
GROUP BY "column", value
