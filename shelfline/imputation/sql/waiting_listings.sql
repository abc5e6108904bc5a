-- uses: listing_targets, rekey_prediction_cache
SELECT target_column, cache_key, title
FROM listing_targets ANTI JOIN rekey_prediction_cache USING (target_column, cache_key)
WHERE rule_value IS NULL AND cache_key != ''
