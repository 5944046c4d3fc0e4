-- Test values of brand, seller and category never seen in labelled listings.
WITH tr AS (
  SELECT trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name,
         coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS SellerID,
         coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4
  FROM listings
),
te AS (
  SELECT trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name,
         coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS SellerID,
         coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4
  FROM test_listings
),
seen AS (
  SELECT DISTINCT 'brand_name' AS "column", brand_name AS value FROM tr
  UNION SELECT DISTINCT 'SellerID', SellerID FROM tr
  UNION SELECT DISTINCT 'CommercialTypeName4', CommercialTypeName4 FROM tr
),
tv AS (
  SELECT 'brand_name' AS "column", brand_name AS value FROM te
  UNION ALL SELECT 'SellerID', SellerID FROM te
  UNION ALL SELECT 'CommercialTypeName4', CommercialTypeName4 FROM te
)
SELECT tv."column",
       count(DISTINCT CASE WHEN seen.value IS NULL THEN tv.value END)::BIGINT AS unseen_values,
       count(*) FILTER (WHERE seen.value IS NULL)::BIGINT AS unseen_rows,
       count(*)::BIGINT AS test_rows
FROM tv LEFT JOIN seen ON tv."column" = seen."column" AND tv.value = seen.value
GROUP BY tv."column"
