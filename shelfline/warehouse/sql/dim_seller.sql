-- uses: staging_rows
SELECT md5(product_seller) AS seller_sk, product_seller, product_is_platform_seller FROM staging_rows GROUP BY ALL
