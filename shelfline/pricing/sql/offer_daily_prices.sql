-- uses: staging_rows
SELECT DISTINCT ON (product_seller, product_url, product_name, scrape_date)
       product_seller, product_url, product_name, scrape_date,
       product_current_price AS price, product_old_price AS old_price, product_availability, product_category,
       count(*) OVER (PARTITION BY product_seller, product_url, product_name, scrape_date) AS observations
FROM staging_rows
WHERE product_url IS NOT NULL AND scrape_date IS NOT NULL
  AND isfinite(product_current_price) AND product_current_price > 0
ORDER BY time_id DESC NULLS LAST, price, old_price, product_availability, product_category
