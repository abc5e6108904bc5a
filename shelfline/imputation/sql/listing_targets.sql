-- One row per listing and target, with its cache key and its rule value unless that is missing.
-- uses: rule_values, prediction_keys
SELECT listing_id, title, target_column, if(target_column = 'product_brand', name_key, signature) AS cache_key,
       if(${is_missing: text}, NULL, text) AS rule_value
FROM (
    FROM rule_values
    UNPIVOT INCLUDE NULLS (text FOR target_column IN (product_category, product_subcategory, product_brand)))
JOIN prediction_keys USING (listing_id)
