-- Items listed under more than one listing id.
SELECT ItemID, count(DISTINCT id)::BIGINT AS listings, min(id) AS first_id, max(id) AS last_id
FROM listings GROUP BY ItemID HAVING count(DISTINCT id) > 1
