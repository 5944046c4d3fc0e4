SELECT ItemID, CAST(date_trunc('day', ts AT TIME ZONE 'UTC') AS DATE) AS day,
       CAST(coalesce(sum(units) FILTER (WHERE event = 'accepted'), 0) AS BIGINT) AS accepted_units,
       CAST(coalesce(sum(units) FILTER (WHERE event = 'delivered'), 0) AS BIGINT) AS delivered_units,
       CAST(coalesce(sum(units) FILTER (WHERE event = 'returned'), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(units) FILTER (WHERE event = 'returned' AND reason = 'fake'), 0) AS BIGINT) AS fake_units,
       coalesce(sum(value) FILTER (WHERE event = 'delivered'), 0) AS delivered_value,
       coalesce(sum(value) FILTER (WHERE event = 'returned'), 0) AS returned_value
FROM (SELECT DISTINCT ON (event_id) *,
             units * CASE WHEN price IS NULL OR lower(CAST(price AS VARCHAR)) IN ('nan', '-nan') THEN 0 ELSE price END AS value
      FROM order_events)
GROUP BY ALL
