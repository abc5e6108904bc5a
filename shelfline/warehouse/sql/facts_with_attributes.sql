-- uses: fact_product, dim_product, dim_seller, dim_date, dim_time
FROM fact_product
JOIN dim_product USING (product_sk)
JOIN (
    SELECT seller_sk, product_seller, bool_or(product_is_platform_seller) AS product_is_platform_seller
    FROM dim_seller GROUP BY ALL) USING (seller_sk)
JOIN dim_date USING (date_id)
JOIN dim_time USING (time_id)
