-- Normalised description words without stop words.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
n AS (
  SELECT id, trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(description, '__MISSING__'),
         '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS t
  FROM listings
)
SELECT id, list_filter(string_split(t, ' '), lambda w: w <> '' AND NOT list_contains(sw.words, w)) AS tokens
FROM n, sw
