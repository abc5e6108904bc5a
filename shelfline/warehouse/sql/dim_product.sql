-- uses: staging_rows
SELECT DISTINCT ON (product_url)
       md5(product_url) AS product_sk, product_name, product_brand, product_category, product_subcategory, product_url,
       product_has_image_url, product_image_url, product_has_ram, product_has_storage, product_ram, product_storage
FROM staging_rows
ORDER BY date_id DESC NULLS LAST, time_id DESC NULLS LAST, 2, 3, 4, 5, 7, 8, 9, 10, 11, 12
