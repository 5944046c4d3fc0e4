-- The 20 riskiest listings by brand encoding, then price against the category median, then id.
WITH assets AS (
  SELECT DISTINCT regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) AS asset_id
  FROM image_files
  WHERE regexp_extract(path, '^(.*/)', 1) LIKE '%/train_images/'
),
kept AS (
  SELECT * FROM listings WHERE CAST(ItemID AS VARCHAR) IN (SELECT asset_id FROM assets)
),
b AS (
  SELECT id, resolution,
         trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand,
         coalesce(CommercialTypeName4, '__MISSING__') AS cat,
         coalesce(CASE WHEN (lower(CAST(PriceDiscounted AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE PriceDiscounted END, 0.0) AS price
  FROM kept
),
g AS (SELECT avg(resolution::DOUBLE) AS g FROM b),
te AS (
  SELECT brand, (sum(resolution)::DOUBLE + 20.0 * (SELECT g FROM g)) / (count(*) + 20.0) AS te
  FROM b GROUP BY brand
),
med AS (SELECT cat, median(price) AS m FROM b GROUP BY cat),
r AS (
  SELECT DISTINCT ON (b.id) b.id, b.brand, te.te, b.price / (med.m + 1.0) AS ratio
  FROM b JOIN te USING (brand) JOIN med USING (cat)
)
SELECT CAST(row_number() OVER (ORDER BY te DESC, ratio ASC, id ASC) AS INTEGER) AS rank,
       id, brand AS brand_name, te AS brand_name_te, ratio AS price_vs_cat_median
FROM r
ORDER BY rank
LIMIT 20
