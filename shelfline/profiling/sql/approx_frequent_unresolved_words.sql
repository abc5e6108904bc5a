-- uses: normalize_categories, prediction_keys
SELECT word, count(*) AS estimated_rows, unresolved_rows
FROM (
    SELECT unnest(list_distinct(string_split(signature, ' '))) AS word, unresolved_rows
    FROM (
        SELECT signature, count(*) OVER () AS unresolved_rows
        FROM prediction_keys JOIN normalize_categories USING (listing_id) WHERE product_category IS NULL))
WHERE word != ''
GROUP BY word, unresolved_rows
HAVING count(*) * 100 >= unresolved_rows
