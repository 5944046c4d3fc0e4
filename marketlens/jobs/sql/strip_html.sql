-- Description with tags, then entity references, replaced by a space.
SELECT id, regexp_replace(regexp_replace(description, '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g') AS description
FROM listings
