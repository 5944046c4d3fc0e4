-- Test listings standardised with the statistics fitted on labelled listings.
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
),
s AS (
  SELECT "column", avg(x) AS mean,
         CASE WHEN count(x) = 0 OR min(x) = max(x) OR stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
  FROM v GROUP BY "column"
),
t AS (SELECT row_number() OVER () AS _r, * FROM test_listings)
SELECT t.id,
  (coalesce(CASE WHEN (lower(CAST(rating_1_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_1_count END, 0.0) - max(CASE WHEN s."column" = 'rating_1_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'rating_1_count' THEN s.scale END) AS rating_1_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(rating_2_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_2_count END, 0.0) - max(CASE WHEN s."column" = 'rating_2_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'rating_2_count' THEN s.scale END) AS rating_2_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(rating_3_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_3_count END, 0.0) - max(CASE WHEN s."column" = 'rating_3_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'rating_3_count' THEN s.scale END) AS rating_3_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(rating_4_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_4_count END, 0.0) - max(CASE WHEN s."column" = 'rating_4_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'rating_4_count' THEN s.scale END) AS rating_4_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(rating_5_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_5_count END, 0.0) - max(CASE WHEN s."column" = 'rating_5_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'rating_5_count' THEN s.scale END) AS rating_5_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(comments_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE comments_published_count END, 0.0) - max(CASE WHEN s."column" = 'comments_published_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'comments_published_count' THEN s.scale END) AS comments_published_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(photos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE photos_published_count END, 0.0) - max(CASE WHEN s."column" = 'photos_published_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'photos_published_count' THEN s.scale END) AS photos_published_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(videos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE videos_published_count END, 0.0) - max(CASE WHEN s."column" = 'videos_published_count' THEN s.mean END)) / max(CASE WHEN s."column" = 'videos_published_count' THEN s.scale END) AS videos_published_count_scaled,
  (coalesce(CASE WHEN (lower(CAST(PriceDiscounted AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE PriceDiscounted END, 0.0) - max(CASE WHEN s."column" = 'PriceDiscounted' THEN s.mean END)) / max(CASE WHEN s."column" = 'PriceDiscounted' THEN s.scale END) AS PriceDiscounted_scaled,
  (CASE WHEN (lower(CAST(t.item_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE t.item_time_alive END - max(CASE WHEN s."column" = 'item_time_alive' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_time_alive' THEN s.scale END) AS item_time_alive_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_fake_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns7 END, 0.0) - max(CASE WHEN s."column" = 'item_count_fake_returns7' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_fake_returns7' THEN s.scale END) AS item_count_fake_returns7_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_fake_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns30 END, 0.0) - max(CASE WHEN s."column" = 'item_count_fake_returns30' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_fake_returns30' THEN s.scale END) AS item_count_fake_returns30_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_fake_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns90 END, 0.0) - max(CASE WHEN s."column" = 'item_count_fake_returns90' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_fake_returns90' THEN s.scale END) AS item_count_fake_returns90_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_sales7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales7 END, 0.0) - max(CASE WHEN s."column" = 'item_count_sales7' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_sales7' THEN s.scale END) AS item_count_sales7_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_sales30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales30 END, 0.0) - max(CASE WHEN s."column" = 'item_count_sales30' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_sales30' THEN s.scale END) AS item_count_sales30_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_sales90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales90 END, 0.0) - max(CASE WHEN s."column" = 'item_count_sales90' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_sales90' THEN s.scale END) AS item_count_sales90_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns7 END, 0.0) - max(CASE WHEN s."column" = 'item_count_returns7' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_returns7' THEN s.scale END) AS item_count_returns7_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns30 END, 0.0) - max(CASE WHEN s."column" = 'item_count_returns30' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_returns30' THEN s.scale END) AS item_count_returns30_scaled,
  (coalesce(CASE WHEN (lower(CAST(item_count_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns90 END, 0.0) - max(CASE WHEN s."column" = 'item_count_returns90' THEN s.mean END)) / max(CASE WHEN s."column" = 'item_count_returns90' THEN s.scale END) AS item_count_returns90_scaled,
  (coalesce(CASE WHEN (lower(CAST(GmvTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal7 END, 0.0) - max(CASE WHEN s."column" = 'GmvTotal7' THEN s.mean END)) / max(CASE WHEN s."column" = 'GmvTotal7' THEN s.scale END) AS GmvTotal7_scaled,
  (coalesce(CASE WHEN (lower(CAST(GmvTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal30 END, 0.0) - max(CASE WHEN s."column" = 'GmvTotal30' THEN s.mean END)) / max(CASE WHEN s."column" = 'GmvTotal30' THEN s.scale END) AS GmvTotal30_scaled,
  (coalesce(CASE WHEN (lower(CAST(GmvTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal90 END, 0.0) - max(CASE WHEN s."column" = 'GmvTotal90' THEN s.mean END)) / max(CASE WHEN s."column" = 'GmvTotal90' THEN s.scale END) AS GmvTotal90_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal7 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal7' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal7' THEN s.scale END) AS ExemplarAcceptedCountTotal7_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal30 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal30' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal30' THEN s.scale END) AS ExemplarAcceptedCountTotal30_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal90 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal90' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarAcceptedCountTotal90' THEN s.scale END) AS ExemplarAcceptedCountTotal90_scaled,
  (coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal7 END, 0.0) - max(CASE WHEN s."column" = 'OrderAcceptedCountTotal7' THEN s.mean END)) / max(CASE WHEN s."column" = 'OrderAcceptedCountTotal7' THEN s.scale END) AS OrderAcceptedCountTotal7_scaled,
  (coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal30 END, 0.0) - max(CASE WHEN s."column" = 'OrderAcceptedCountTotal30' THEN s.mean END)) / max(CASE WHEN s."column" = 'OrderAcceptedCountTotal30' THEN s.scale END) AS OrderAcceptedCountTotal30_scaled,
  (coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal90 END, 0.0) - max(CASE WHEN s."column" = 'OrderAcceptedCountTotal90' THEN s.mean END)) / max(CASE WHEN s."column" = 'OrderAcceptedCountTotal90' THEN s.scale END) AS OrderAcceptedCountTotal90_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal7 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal7' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal7' THEN s.scale END) AS ExemplarReturnedCountTotal7_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal30 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal30' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal30' THEN s.scale END) AS ExemplarReturnedCountTotal30_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal90 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal90' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedCountTotal90' THEN s.scale END) AS ExemplarReturnedCountTotal90_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal7 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal7' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal7' THEN s.scale END) AS ExemplarReturnedValueTotal7_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal30 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal30' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal30' THEN s.scale END) AS ExemplarReturnedValueTotal30_scaled,
  (coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal90 END, 0.0) - max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal90' THEN s.mean END)) / max(CASE WHEN s."column" = 'ExemplarReturnedValueTotal90' THEN s.scale END) AS ExemplarReturnedValueTotal90_scaled,
  (coalesce(CASE WHEN (lower(CAST(ItemVarietyCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemVarietyCount END, 0.0) - max(CASE WHEN s."column" = 'ItemVarietyCount' THEN s.mean END)) / max(CASE WHEN s."column" = 'ItemVarietyCount' THEN s.scale END) AS ItemVarietyCount_scaled,
  (coalesce(CASE WHEN (lower(CAST(ItemAvailableCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemAvailableCount END, 0.0) - max(CASE WHEN s."column" = 'ItemAvailableCount' THEN s.mean END)) / max(CASE WHEN s."column" = 'ItemAvailableCount' THEN s.scale END) AS ItemAvailableCount_scaled,
  (CASE WHEN (lower(CAST(t.seller_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE t.seller_time_alive END - max(CASE WHEN s."column" = 'seller_time_alive' THEN s.mean END)) / max(CASE WHEN s."column" = 'seller_time_alive' THEN s.scale END) AS seller_time_alive_scaled
FROM t, s
GROUP BY t._r, t.id, t.rating_1_count, t.rating_2_count, t.rating_3_count, t.rating_4_count, t.rating_5_count, t.comments_published_count, t.photos_published_count, t.videos_published_count, t.PriceDiscounted, t.item_time_alive, t.item_count_fake_returns7, t.item_count_fake_returns30, t.item_count_fake_returns90, t.item_count_sales7, t.item_count_sales30, t.item_count_sales90, t.item_count_returns7, t.item_count_returns30, t.item_count_returns90, t.GmvTotal7, t.GmvTotal30, t.GmvTotal90, t.ExemplarAcceptedCountTotal7, t.ExemplarAcceptedCountTotal30, t.ExemplarAcceptedCountTotal90, t.OrderAcceptedCountTotal7, t.OrderAcceptedCountTotal30, t.OrderAcceptedCountTotal90, t.ExemplarReturnedCountTotal7, t.ExemplarReturnedCountTotal30, t.ExemplarReturnedCountTotal90, t.ExemplarReturnedValueTotal7, t.ExemplarReturnedValueTotal30, t.ExemplarReturnedValueTotal90, t.ItemVarietyCount, t.ItemAvailableCount, t.seller_time_alive
