-- Normalised brand after the placeholder fill.
SELECT id, trim(regexp_replace(lower(coalesce(brand_name, '__MISSING__')), '[^a-zа-яё0-9]+', ' ', 'g')) AS brand_name
FROM listings
