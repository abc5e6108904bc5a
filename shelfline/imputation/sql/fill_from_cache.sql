-- uses: listing_targets, rekey_prediction_cache
WITH choices AS (
    SELECT listing_id, target_column, coalesce(rule_value, predicted_value) AS chosen,
           CASE WHEN rule_value IS NOT NULL THEN 'rule' WHEN predicted_value IS NOT NULL THEN 'cache'
                ELSE 'default' END AS source
    FROM listing_targets LEFT JOIN rekey_prediction_cache USING (target_column, cache_key))
FROM ${filled_columns}
