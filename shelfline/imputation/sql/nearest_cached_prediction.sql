-- uses: unseen_prediction_keys, rekey_prediction_cache
WITH asked AS (
    SELECT target_column, cache_key, list_distinct(string_split(cache_key, ' ')) AS words FROM unseen_prediction_keys),
answered AS (
    SELECT target_column, cache_key AS matched_key, predicted_value,
           list_distinct(string_split(cache_key, ' ')) AS words
    FROM rekey_prediction_cache WHERE NOT ${is_missing: predicted_value}),
scored AS (
    SELECT target_column, cache_key, matched_key, predicted_value,
           count(*) / (min(a.size + b.size) - count(*)) AS similarity
    FROM (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM asked) a
    JOIN (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word FROM answered) b
    USING (target_column, word)
    GROUP BY ALL),
best AS (
    FROM scored WHERE similarity >= 0.75
    QUALIFY row_number() OVER (PARTITION BY target_column, cache_key ORDER BY similarity DESC, matched_key) = 1)
SELECT target_column, cache_key, matched_key, predicted_value, similarity
FROM asked LEFT JOIN best USING (target_column, cache_key)
