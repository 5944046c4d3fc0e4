-- Price against the exact median price of the listing's category.
WITH p AS (
  SELECT id, coalesce(CommercialTypeName4, '__MISSING__') AS category,
         coalesce(CASE WHEN (lower(CAST(PriceDiscounted AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE PriceDiscounted END, 0.0) AS price
  FROM listings
),
m AS (SELECT category, median(price)::DOUBLE AS category_median FROM p GROUP BY category)
SELECT id, category, category_median, price / (category_median + 1.0) AS price_vs_cat_median
FROM p JOIN m USING (category)
