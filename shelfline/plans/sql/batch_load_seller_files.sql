-- uses: csv_records, read_seller_files, seller_file_schema_check
WITH raw_listings AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS listing_id, file_id AS run_date, *
    FROM read_seller_files WHERE file_id IN (SELECT file_id FROM seller_file_schema_check WHERE status = 'accepted')),
kept AS (
    SELECT listing_id, file_id, record_no FROM ${profiled_listings}
    WHERE listing_id IN (SELECT listing_id FROM ${dedup_listings}) OR (dedup_key = 'product_url' AND file_id IN (
        SELECT file_id FROM csv_records WHERE record_no = 0 AND NOT list_contains(fields, 'product_url'))))
SELECT file_id, record_no, seller, run_date, product_url, product_name, product_seller, product_is_platform_seller,
       if(${is_missing: product_category}, NULL, product_category) AS product_category,
       if(${is_missing: product_subcategory}, NULL, product_subcategory) AS product_subcategory,
       if(${is_missing: product_brand}, NULL, product_brand) AS product_brand,
       product_current_price, product_old_price, product_discount_amount, product_discount_percentage,
       product_has_discount, product_availability, product_measuring_unit, product_count, product_weight,
       product_image_url, product_has_image_url, product_ram, product_has_ram, product_storage, product_has_storage,
       timestamp_timezone, date_id, holyday_name, time_id
FROM kept
JOIN seller_files USING (file_id)
JOIN ${listing_features} USING (listing_id)
JOIN ${rule_values} USING (listing_id)
