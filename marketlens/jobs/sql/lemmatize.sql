-- Description tokens without stop words, each replaced by its lemma.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
lm AS (SELECT map(list(token), list(lemma)) AS m FROM lemmas),
n AS (
  SELECT id, trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(description, '__MISSING__'),
         '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS t
  FROM listings
)
SELECT id, list_transform(list_filter(string_split(t, ' '), lambda w: w <> '' AND NOT list_contains(sw.words, w)),
                          lambda w: coalesce(lm.m[w], w)) AS lemmas
FROM n, sw, lm
