-- Test listings encoded with the labelled listings' target encodings; unseen values get the global mean.
WITH v AS (
  SELECT resolution,
         trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name,
         coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS SellerID,
         coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4
  FROM listings
),
g AS (SELECT avg(resolution::DOUBLE) AS g FROM v),
b AS (SELECT brand_name AS value, (sum(resolution) + 20.0 * any_value(g.g)) / (count(*) + 20.0) AS e FROM v, g GROUP BY brand_name),
s AS (SELECT SellerID AS value, (sum(resolution) + 20.0 * any_value(g.g)) / (count(*) + 20.0) AS e FROM v, g GROUP BY SellerID),
c AS (SELECT CommercialTypeName4 AS value, (sum(resolution) + 20.0 * any_value(g.g)) / (count(*) + 20.0) AS e FROM v, g GROUP BY CommercialTypeName4),
t AS (
  SELECT id,
         trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name,
         coalesce(CAST(SellerID AS VARCHAR), '__MISSING__') AS SellerID,
         coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4
  FROM test_listings
)
SELECT t.id, coalesce(b.e, g.g) AS brand_name_te, coalesce(s.e, g.g) AS SellerID_te,
       coalesce(c.e, g.g) AS CommercialTypeName4_te
FROM t CROSS JOIN g
LEFT JOIN b ON t.brand_name = b.value
LEFT JOIN s ON t.SellerID = s.value
LEFT JOIN c ON t.CommercialTypeName4 = c.value
