-- Any fake returns in the last 90 days.
SELECT id, coalesce(CASE WHEN (lower(CAST(item_count_fake_returns90 AS VARCHAR)) IN ('nan', '-nan')) THEN NULL ELSE item_count_fake_returns90 END > 0, false)::INTEGER AS has_fake_returns
FROM listings
