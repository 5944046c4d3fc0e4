-- Class counts and the negatives-per-positive weight.
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE resolution = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE resolution = 0)::BIGINT AS negatives,
       (count(*) FILTER (WHERE resolution = 1))::DOUBLE / count(*) AS positive_rate,
       CASE WHEN count(*) FILTER (WHERE resolution = 1) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE resolution = 0))::DOUBLE / count(*) FILTER (WHERE resolution = 1) END
         AS negatives_per_positive
FROM listings
