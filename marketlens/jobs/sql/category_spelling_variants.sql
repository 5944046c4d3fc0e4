WITH rows AS (
  SELECT CommercialTypeName4 AS value, 1 AS labelled FROM listings
  UNION ALL SELECT CommercialTypeName4, 0 FROM test_listings
), counted AS (
  SELECT trim(lower(value), ' ') AS merged, value, sum(labelled)::BIGINT AS labelled_rows, sum(1 - labelled)::BIGINT AS unlabelled_rows
  FROM rows WHERE value IS NOT NULL GROUP BY value
)
SELECT * FROM counted QUALIFY count(*) OVER (PARTITION BY merged) > 1
