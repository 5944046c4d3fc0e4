-- Activity of an item before each decision, from a plain join of decisions and earlier events.
WITH judged AS (
    SELECT DISTINCT ON (id, decided_at) id, ItemID, decided_at, resolution FROM decisions
), happened AS (
    SELECT DISTINCT ON (event_id) ItemID, order_id, event, reason, units, ts,
           units * CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN 0 ELSE price END AS value
    FROM order_events
), e AS (
    SELECT j.id, j.ItemID, j.decided_at, j.resolution, h.order_id, h.event, h.reason, h.units, h.value,
           epoch_us(j.decided_at) - epoch_us(h.ts) AS age
    FROM judged j LEFT JOIN happened h ON h.ItemID = j.ItemID AND h.ts < j.decided_at
)
SELECT e.id, e.ItemID, e.decided_at, any_value(e.resolution) AS resolution,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.reason = 'fake' AND e.age <= 7 * 86400000000) AS DOUBLE) AS item_count_fake_returns7,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.reason = 'fake' AND e.age <= 30 * 86400000000) AS DOUBLE) AS item_count_fake_returns30,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.reason = 'fake' AND e.age <= 90 * 86400000000) AS DOUBLE) AS item_count_fake_returns90,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'delivered' AND e.age <= 7 * 86400000000) AS DOUBLE) AS item_count_sales7,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'delivered' AND e.age <= 30 * 86400000000) AS DOUBLE) AS item_count_sales30,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'delivered' AND e.age <= 90 * 86400000000) AS DOUBLE) AS item_count_sales90,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.age <= 7 * 86400000000) AS DOUBLE) AS item_count_returns7,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.age <= 30 * 86400000000) AS DOUBLE) AS item_count_returns30,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'returned' AND e.age <= 90 * 86400000000) AS DOUBLE) AS item_count_returns90,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'delivered' AND e.age <= 7 * 86400000000), 0) AS DOUBLE) AS GmvTotal7,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'delivered' AND e.age <= 30 * 86400000000), 0) AS DOUBLE) AS GmvTotal30,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'delivered' AND e.age <= 90 * 86400000000), 0) AS DOUBLE) AS GmvTotal90,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'accepted' AND e.age <= 7 * 86400000000), 0) AS DOUBLE) AS ExemplarAcceptedCountTotal7,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'accepted' AND e.age <= 30 * 86400000000), 0) AS DOUBLE) AS ExemplarAcceptedCountTotal30,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'accepted' AND e.age <= 90 * 86400000000), 0) AS DOUBLE) AS ExemplarAcceptedCountTotal90,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'accepted' AND e.age <= 7 * 86400000000) AS DOUBLE) AS OrderAcceptedCountTotal7,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'accepted' AND e.age <= 30 * 86400000000) AS DOUBLE) AS OrderAcceptedCountTotal30,
       CAST(count(DISTINCT e.order_id) FILTER (WHERE e.event = 'accepted' AND e.age <= 90 * 86400000000) AS DOUBLE) AS OrderAcceptedCountTotal90,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'returned' AND e.age <= 7 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedCountTotal7,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'returned' AND e.age <= 30 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedCountTotal30,
       CAST(coalesce(sum(e.units) FILTER (WHERE e.event = 'returned' AND e.age <= 90 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedCountTotal90,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'returned' AND e.age <= 7 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedValueTotal7,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'returned' AND e.age <= 30 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedValueTotal30,
       CAST(coalesce(sum(e.value) FILTER (WHERE e.event = 'returned' AND e.age <= 90 * 86400000000), 0) AS DOUBLE) AS ExemplarReturnedValueTotal90
FROM e
GROUP BY e.id, e.ItemID, e.decided_at
