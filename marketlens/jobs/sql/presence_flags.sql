-- Raw presence of ratings and brand.
SELECT id, (CASE WHEN (lower(CAST(rating_1_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_1_count END IS NOT NULL)::INTEGER AS has_ratings,
       (brand_name IS NOT NULL)::INTEGER AS has_brand
FROM listings
