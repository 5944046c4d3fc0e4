-- Batches of 64 rows in id order.
SELECT id, ((row_number() OVER (ORDER BY id) - 1) // 64)::BIGINT AS batch_id FROM listings
