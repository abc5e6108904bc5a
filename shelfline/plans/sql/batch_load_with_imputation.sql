-- uses: batch_load_seller_files, rekey_prediction_cache, parse_model_responses
WITH raw_listings AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS listing_id, *
    FROM read_seller_files WHERE file_id IN (SELECT file_id FROM seller_file_schema_check WHERE status = 'accepted')),
replies AS (
    SELECT target_column, if(target_column = 'product_brand', name_key, ${signature: name_key}) AS cache_key,
           arg_max(predicted_value, (called_at, call_id, entry_no)) AS answer
    FROM (SELECT *, ${name_key: input_key} AS name_key FROM parse_model_responses)
    JOIN model_calls USING (call_id, target_column)
    WHERE predicted_value IS NOT NULL AND name_key != ''
    GROUP BY ALL),
choices AS (
    SELECT listing_id, target_column, coalesce(rule_value, predicted_value, answer) AS chosen,
           CASE WHEN rule_value IS NOT NULL THEN 'rule' WHEN predicted_value IS NOT NULL THEN 'cache'
                WHEN answer IS NOT NULL THEN 'predicted' ELSE 'default' END AS source
    FROM ${listing_targets}
    LEFT JOIN rekey_prediction_cache USING (target_column, cache_key)
    LEFT JOIN (FROM replies ANTI JOIN rekey_prediction_cache USING (target_column, cache_key))
        USING (target_column, cache_key))
SELECT file_id, record_no, seller, run_date, product_url, product_name, product_seller,
       if(${is_missing: f.product_category}, NULL, f.product_category) AS product_category,
       if(${is_missing: f.product_subcategory}, NULL, f.product_subcategory) AS product_subcategory,
       if(${is_missing: f.product_brand}, NULL, f.product_brand) AS product_brand,
       category_source, subcategory_source, brand_source,
       product_current_price, product_old_price, product_availability, date_id, time_id
FROM batch_load_seller_files
JOIN (SELECT listing_id, file_id, record_no FROM raw_listings) USING (file_id, record_no)
JOIN ${filled_columns} f USING (listing_id)
