-- uses: csv_records
WITH files AS (
    SELECT file_id, seller, coalesce(max(record_no), 0) AS records,
           coalesce(first(fields) FILTER (record_no = 0), []) AS header,
           ['title', 'name', 'product_current_price', 'product_old_price', 'product_discount', 'product_url',
            'product_image_url', 'product_seller', 'product_availability', 'product_category', 'product_subcategory',
            'product_unit', 'product_weight', 'scraping_time', 'timestamp_timezone', 'product_brand', 'product_ram',
            'product_storage'] AS raw_fields
    FROM seller_files LEFT JOIN csv_records USING (file_id) GROUP BY file_id, seller)
SELECT file_id, seller, records,
       coalesce(array_to_string([needed FOR needed IN [
           if(availability_strategy = 'price_positive', NULL, 'product_availability'),
           'product_current_price',
           if(price_strategy IN ('text_discount', 'int_percent'), 'product_discount', NULL),
           'product_old_price',
           if(keep_csv_product_seller, 'product_seller', NULL)
       ] IF NOT list_contains(header, needed)], ','), '') AS missing_needed,
       len([field FOR field IN raw_fields IF NOT list_contains(header, field)])::INT AS absent_columns,
       len([field FOR field IN header IF NOT list_contains(raw_fields, field)])::INT AS unknown_columns,
       CASE WHEN records = 0 THEN 'empty' WHEN missing_needed != '' THEN 'schema_mismatch' ELSE 'accepted' END AS status
FROM files LEFT JOIN seller_profiles USING (seller)
