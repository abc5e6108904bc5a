-- uses: dim_product
SELECT product_sk, product_name, product_has_image_url, product_image_url
FROM dim_product
WHERE CASE product_has_image_url WHEN 1 THEN lower(product_image_url) = 'missing_url'
                                 WHEN 0 THEN lower(product_image_url) != 'missing_url' END
