-- uses: listing_targets, rekey_prediction_cache, unseen_prediction_keys
WITH votes AS (
    SELECT target_column, cache_key, rule_value AS answer
    FROM listing_targets SEMI JOIN unseen_prediction_keys USING (target_column, cache_key)
    WHERE rule_value IS NOT NULL
    GROUP BY target_column, cache_key, rule_value
    QUALIFY row_number() OVER (PARTITION BY target_column, cache_key ORDER BY count(*) DESC, rule_value) = 1),
choices AS (
    SELECT listing_id, target_column, coalesce(rule_value, predicted_value, answer) AS chosen,
           CASE WHEN rule_value IS NOT NULL THEN 'rule' WHEN predicted_value IS NOT NULL THEN 'cache'
                WHEN answer IS NOT NULL THEN 'predicted' ELSE 'default' END AS source
    FROM listing_targets
    LEFT JOIN rekey_prediction_cache USING (target_column, cache_key)
    LEFT JOIN votes USING (target_column, cache_key))
FROM ${filled_columns}
