-- uses: staging_rows, fact_product
SELECT table_name, product_sk, date_id, time_id, count(*) AS row_count, count(DISTINCT seller) AS sellers
FROM (
    SELECT 'staging_model' AS table_name, md5(product_url) AS product_sk, date_id, time_id, product_seller AS seller
    FROM staging_rows WHERE product_url IS NOT NULL AND date_id IS NOT NULL AND time_id IS NOT NULL
    UNION ALL
    SELECT 'fact_product', product_sk, date_id, time_id, seller_sk FROM fact_product)
GROUP BY ALL HAVING count(*) > 1
