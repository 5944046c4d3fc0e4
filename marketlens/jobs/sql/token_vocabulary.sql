-- Distinct cleaned (not lemmatised) words of description and name with their frequencies.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
n AS (
  SELECT row_number() OVER () AS r,
    trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(description, '__MISSING__'),
      '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS d0,
    trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(name_rus, ''),
      '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS n0
  FROM listings
),
t AS (
  SELECT r, unnest(list_filter(string_split(d0, ' ') || string_split(n0, ' '),
                               lambda w: w <> '' AND NOT list_contains(sw.words, w))) AS token
  FROM n, sw
)
SELECT token, count(*)::BIGINT AS occurrences, count(DISTINCT r)::BIGINT AS listing_rows,
       token IN (SELECT token FROM lemmas) AS has_lemma
FROM t GROUP BY token
