-- Missing shares and the greatest distance of the cumulative distributions per numeric column.
WITH l AS (
  UNPIVOT (SELECT * EXCLUDE (id, "ItemID", "SellerID", brand_name, name_rus, description, "CommercialTypeName4", resolution)
           FROM listings) ON COLUMNS(*) INTO NAME "column" VALUE x
),
t AS (
  UNPIVOT (SELECT * EXCLUDE (id, "ItemID", "SellerID", brand_name, name_rus, description, "CommercialTypeName4")
           FROM test_listings) ON COLUMNS(*) INTO NAME "column" VALUE x
),
u AS (
  SELECT * FROM (SELECT "column", x, 1 AS a, 0 AS b FROM l UNION ALL SELECT "column", x, 0, 1 FROM t)
  WHERE NOT (lower(CAST(x AS VARCHAR)) IN ('nan', '-nan'))
),
g AS (
  SELECT *, sum(a) OVER upto AS a_upto, sum(b) OVER upto AS b_upto, sum(a) OVER whole AS a_all, sum(b) OVER whole AS b_all
  FROM u WINDOW upto AS (PARTITION BY "column" ORDER BY x), whole AS (PARTITION BY "column")
)
SELECT "column", 1 - sum(a)::DOUBLE / (SELECT count(*) FROM listings) AS labelled_missing,
       1 - sum(b)::DOUBLE / (SELECT count(*) FROM test_listings) AS unlabelled_missing,
       max(abs(a_upto::DOUBLE / a_all - b_upto::DOUBLE / b_all)) AS distance
FROM g GROUP BY "column"
