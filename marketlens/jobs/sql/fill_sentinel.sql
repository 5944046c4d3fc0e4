-- Missing brand, category and description become the placeholder.
SELECT id, coalesce(brand_name, '__MISSING__') AS brand_name,
       coalesce(CommercialTypeName4, '__MISSING__') AS CommercialTypeName4,
       coalesce(description, '__MISSING__') AS description
FROM listings
