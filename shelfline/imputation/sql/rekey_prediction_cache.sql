SELECT target_column,
       if(target_column IN ('product_category', 'product_subcategory'), ${signature: name_key}, name_key) AS cache_key,
       min(predicted_value) AS predicted_value, count(*) AS entries, count(DISTINCT predicted_value) AS distinct_values
FROM (SELECT *, ${name_key: input_key} AS name_key FROM prediction_cache)
WHERE name_key != ''
GROUP BY target_column, cache_key
