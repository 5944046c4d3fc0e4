-- Zero-fill every double column except the two age columns; NaN counts as missing.
SELECT id,
       coalesce(CASE WHEN (lower(CAST(rating_1_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_1_count END, 0.0) AS rating_1_count,
       coalesce(CASE WHEN (lower(CAST(rating_2_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_2_count END, 0.0) AS rating_2_count,
       coalesce(CASE WHEN (lower(CAST(rating_3_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_3_count END, 0.0) AS rating_3_count,
       coalesce(CASE WHEN (lower(CAST(rating_4_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_4_count END, 0.0) AS rating_4_count,
       coalesce(CASE WHEN (lower(CAST(rating_5_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE rating_5_count END, 0.0) AS rating_5_count,
       coalesce(CASE WHEN (lower(CAST(comments_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE comments_published_count END, 0.0) AS comments_published_count,
       coalesce(CASE WHEN (lower(CAST(photos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE photos_published_count END, 0.0) AS photos_published_count,
       coalesce(CASE WHEN (lower(CAST(videos_published_count AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE videos_published_count END, 0.0) AS videos_published_count,
       coalesce(CASE WHEN (lower(CAST(PriceDiscounted AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE PriceDiscounted END, 0.0) AS PriceDiscounted,
       CASE WHEN (lower(CAST(item_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_time_alive END AS item_time_alive,
       coalesce(CASE WHEN (lower(CAST(item_count_fake_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns7 END, 0.0) AS item_count_fake_returns7,
       coalesce(CASE WHEN (lower(CAST(item_count_fake_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns30 END, 0.0) AS item_count_fake_returns30,
       coalesce(CASE WHEN (lower(CAST(item_count_fake_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns90 END, 0.0) AS item_count_fake_returns90,
       coalesce(CASE WHEN (lower(CAST(item_count_sales7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales7 END, 0.0) AS item_count_sales7,
       coalesce(CASE WHEN (lower(CAST(item_count_sales30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales30 END, 0.0) AS item_count_sales30,
       coalesce(CASE WHEN (lower(CAST(item_count_sales90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_sales90 END, 0.0) AS item_count_sales90,
       coalesce(CASE WHEN (lower(CAST(item_count_returns7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns7 END, 0.0) AS item_count_returns7,
       coalesce(CASE WHEN (lower(CAST(item_count_returns30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns30 END, 0.0) AS item_count_returns30,
       coalesce(CASE WHEN (lower(CAST(item_count_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_returns90 END, 0.0) AS item_count_returns90,
       coalesce(CASE WHEN (lower(CAST(GmvTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal7 END, 0.0) AS GmvTotal7,
       coalesce(CASE WHEN (lower(CAST(GmvTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal30 END, 0.0) AS GmvTotal30,
       coalesce(CASE WHEN (lower(CAST(GmvTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE GmvTotal90 END, 0.0) AS GmvTotal90,
       coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal7 END, 0.0) AS ExemplarAcceptedCountTotal7,
       coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal30 END, 0.0) AS ExemplarAcceptedCountTotal30,
       coalesce(CASE WHEN (lower(CAST(ExemplarAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarAcceptedCountTotal90 END, 0.0) AS ExemplarAcceptedCountTotal90,
       coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal7 END, 0.0) AS OrderAcceptedCountTotal7,
       coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal30 END, 0.0) AS OrderAcceptedCountTotal30,
       coalesce(CASE WHEN (lower(CAST(OrderAcceptedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE OrderAcceptedCountTotal90 END, 0.0) AS OrderAcceptedCountTotal90,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal7 END, 0.0) AS ExemplarReturnedCountTotal7,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal30 END, 0.0) AS ExemplarReturnedCountTotal30,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedCountTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedCountTotal90 END, 0.0) AS ExemplarReturnedCountTotal90,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal7 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal7 END, 0.0) AS ExemplarReturnedValueTotal7,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal30 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal30 END, 0.0) AS ExemplarReturnedValueTotal30,
       coalesce(CASE WHEN (lower(CAST(ExemplarReturnedValueTotal90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ExemplarReturnedValueTotal90 END, 0.0) AS ExemplarReturnedValueTotal90,
       coalesce(CASE WHEN (lower(CAST(ItemVarietyCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemVarietyCount END, 0.0) AS ItemVarietyCount,
       coalesce(CASE WHEN (lower(CAST(ItemAvailableCount AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE ItemAvailableCount END, 0.0) AS ItemAvailableCount,
       CASE WHEN (lower(CAST(seller_time_alive AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE seller_time_alive END AS seller_time_alive
FROM listings
