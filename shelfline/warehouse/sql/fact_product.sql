-- uses: staging_rows
SELECT md5(product_url || date_id || time_id || product_seller) AS fact_id,
       md5(product_url) AS product_sk, md5(product_seller) AS seller_sk, * EXCLUDE (product_url, product_seller)
FROM (
    SELECT DISTINCT ON (product_url, date_id, time_id)
           product_url, date_id, time_id, product_seller, product_current_price, product_old_price,
           product_discount_amount, product_discount_percentage, product_has_discount, product_availability,
           product_count, product_weight, product_measuring_unit
    FROM staging_rows
    WHERE product_url IS NOT NULL AND date_id IS NOT NULL AND time_id IS NOT NULL
    ORDER BY ALL NULLS LAST)
