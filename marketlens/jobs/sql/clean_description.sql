-- Cleaned description and name: markup removed, normalised, stop words dropped, lemmas.
WITH sw AS (SELECT list(word) AS words FROM stop_words),
lm AS (SELECT map(list(token), list(lemma)) AS m FROM lemmas),
n AS (
  SELECT *,
    trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(description, '__MISSING__'),
      '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS d0,
    trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(name_rus, ''),
      '<[^>]+>', ' ', 'g'), '&[a-zA-Z0-9#]+;', ' ', 'g')), '[^a-zа-яё0-9]+', ' ', 'g')) AS n0
  FROM listings
),
c AS (
  SELECT n.*,
    array_to_string(list_transform(list_filter(string_split(d0, ' '), lambda w: w <> '' AND NOT list_contains(sw.words, w)),
                                   lambda w: coalesce(lm.m[w], w)), ' ') AS d,
    array_to_string(list_transform(list_filter(string_split(n0, ' '), lambda w: w <> '' AND NOT list_contains(sw.words, w)),
                                   lambda w: coalesce(lm.m[w], w)), ' ') AS nm
  FROM n, sw, lm
)
SELECT id, d AS description, nm AS name_rus FROM c
