-- Mean and population standard deviation of each zero-filled numeric column.
WITH v AS (
  SELECT u.col AS "column", u.x
  FROM listings, LATERAL (VALUES
    ('rating_1_count', coalesce(CASE WHEN (lower(CAST(rating_1_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_1_count END, 0.0)),
    ('rating_2_count', coalesce(CASE WHEN (lower(CAST(rating_2_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_2_count END, 0.0)),
    ('rating_3_count', coalesce(CASE WHEN (lower(CAST(rating_3_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_3_count END, 0.0)),
    ('rating_4_count', coalesce(CASE WHEN (lower(CAST(rating_4_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_4_count END, 0.0)),
    ('rating_5_count', coalesce(CASE WHEN (lower(CAST(rating_5_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_5_count END, 0.0)),
    ('comments_published_count', coalesce(CASE WHEN (lower(CAST(comments_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE comments_published_count END, 0.0)),
    ('photos_published_count', coalesce(CASE WHEN (lower(CAST(photos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE photos_published_count END, 0.0)),
    ('videos_published_count', coalesce(CASE WHEN (lower(CAST(videos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE videos_published_count END, 0.0)),
    ('PriceDiscounted', coalesce(CASE WHEN (lower(CAST(PriceDiscounted AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE PriceDiscounted END, 0.0)),
    ('item_time_alive', CASE WHEN (lower(CAST(item_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_time_alive END),
    ('item_count_fake_returns7', coalesce(CASE WHEN (lower(CAST(item_count_fake_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns7 END, 0.0)),
    ('item_count_fake_returns30', coalesce(CASE WHEN (lower(CAST(item_count_fake_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns30 END, 0.0)),
    ('item_count_fake_returns90', coalesce(CASE WHEN (lower(CAST(item_count_fake_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns90 END, 0.0)),
    ('item_count_sales7', coalesce(CASE WHEN (lower(CAST(item_count_sales7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales7 END, 0.0)),
    ('item_count_sales30', coalesce(CASE WHEN (lower(CAST(item_count_sales30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales30 END, 0.0)),
    ('item_count_sales90', coalesce(CASE WHEN (lower(CAST(item_count_sales90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales90 END, 0.0)),
    ('item_count_returns7', coalesce(CASE WHEN (lower(CAST(item_count_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns7 END, 0.0)),
    ('item_count_returns30', coalesce(CASE WHEN (lower(CAST(item_count_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns30 END, 0.0)),
    ('item_count_returns90', coalesce(CASE WHEN (lower(CAST(item_count_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns90 END, 0.0)),
    ('GmvTotal7', coalesce(CASE WHEN (lower(CAST(GmvTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal7 END, 0.0)),
    ('GmvTotal30', coalesce(CASE WHEN (lower(CAST(GmvTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal30 END, 0.0)),
    ('GmvTotal90', coalesce(CASE WHEN (lower(CAST(GmvTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal90 END, 0.0)),
    ('ExemplarAcceptedCountTotal7', coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal7 END, 0.0)),
    ('ExemplarAcceptedCountTotal30', coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal30 END, 0.0)),
    ('ExemplarAcceptedCountTotal90', coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal90 END, 0.0)),
    ('OrderAcceptedCountTotal7', coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal7 END, 0.0)),
    ('OrderAcceptedCountTotal30', coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal30 END, 0.0)),
    ('OrderAcceptedCountTotal90', coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal90 END, 0.0)),
    ('ExemplarReturnedCountTotal7', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal7 END, 0.0)),
    ('ExemplarReturnedCountTotal30', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal30 END, 0.0)),
    ('ExemplarReturnedCountTotal90', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal90 END, 0.0)),
    ('ExemplarReturnedValueTotal7', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal7 END, 0.0)),
    ('ExemplarReturnedValueTotal30', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal30 END, 0.0)),
    ('ExemplarReturnedValueTotal90', coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal90 END, 0.0)),
    ('ItemVarietyCount', coalesce(CASE WHEN (lower(CAST(ItemVarietyCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemVarietyCount END, 0.0)),
    ('ItemAvailableCount', coalesce(CASE WHEN (lower(CAST(ItemAvailableCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemAvailableCount END, 0.0)),
    ('seller_time_alive', CASE WHEN (lower(CAST(seller_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE seller_time_alive END)
  ) AS u(col, x)
)
SELECT "column", count(x)::BIGINT AS n, avg(x) AS mean,
       CASE WHEN count(x) = 0 OR min(x) = max(x) OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM v GROUP BY "column"
