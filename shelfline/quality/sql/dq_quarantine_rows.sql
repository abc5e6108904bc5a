-- uses: tested_source_cells
WITH reasons AS (
    SELECT row_no, array_to_string(list_sort(list(column_name || ':' || test_name)), ',') AS failed_tests
    FROM tested_source_cells WHERE failed GROUP BY row_no),
quarantined AS (
    SELECT * EXCLUDE (row_no), count(*) AS copies
    FROM (SELECT *, row_number() OVER (ORDER BY t) AS row_no FROM staged_listings t) JOIN reasons USING (row_no)
    GROUP BY ALL)
SELECT product_url, product_name, product_seller, product_is_platform_seller,
       product_category, product_subcategory, product_brand, product_current_price, product_old_price,
       product_discount_amount, product_discount_percentage, product_has_discount, product_availability,
       product_measuring_unit, product_count, product_weight, product_image_url, product_has_image_url,
       product_ram, product_has_ram, product_storage, product_has_storage, timestamp_timezone,
       date_id, scrape_date, holyday_name, time_id, copies, failed_tests
FROM quarantined
