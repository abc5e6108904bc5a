-- uses: staging_rows, dim_product, dim_seller, dim_date, dim_time, fact_product, time_spine
SELECT table_name, count(*) AS row_count, count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS null_keys
FROM (
    SELECT 'staging_model' AS table_name, product_url AS key FROM staging_rows
    UNION ALL SELECT 'dim_product', product_sk FROM dim_product
    UNION ALL SELECT 'dim_seller', seller_sk FROM dim_seller
    UNION ALL SELECT 'dim_date', date_id::VARCHAR FROM dim_date
    UNION ALL SELECT 'dim_time', time_id::VARCHAR FROM dim_time
    UNION ALL SELECT 'fact_product', fact_id FROM fact_product
    UNION ALL SELECT 'time_spine', date_day::VARCHAR FROM time_spine)
GROUP BY table_name
