-- Rows before, removed and kept by the image filter, per split.
WITH files AS (
  SELECT regexp_extract(path, '^(.*/)', 1) AS folder,
         regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^(.+?)(\.[^.]*)?$', 1) AS asset_id
  FROM image_files
),
tr AS (SELECT DISTINCT asset_id FROM files WHERE folder LIKE '%/train_images/'),
te AS (SELECT DISTINCT asset_id FROM files WHERE folder LIKE '%/test_images/'),
s AS (
  SELECT 'train' AS split, count(*) AS rows_before,
         count(*) FILTER (WHERE CAST(ItemID AS VARCHAR) NOT IN (SELECT asset_id FROM tr)) AS rows_removed
  FROM listings
  UNION ALL
  SELECT 'test', count(*),
         count(*) FILTER (WHERE CAST(ItemID AS VARCHAR) NOT IN (SELECT asset_id FROM te))
  FROM test_listings
)
SELECT split, rows_before::BIGINT AS rows_before, rows_removed::BIGINT AS rows_removed,
       (rows_before - rows_removed)::BIGINT AS rows_kept
FROM s
