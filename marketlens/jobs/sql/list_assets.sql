-- Distinct (folder, file stem) pairs of the file listing.
SELECT DISTINCT regexp_extract(path, '^(.*/)', 1) AS folder,
       regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) AS asset_id
FROM image_files
