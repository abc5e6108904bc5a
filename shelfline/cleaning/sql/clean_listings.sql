-- uses: cleaned_rows
SELECT listing_id, seller, run_date, product_url, product_name, product_seller, product_is_platform_seller,
       product_category, product_subcategory, product_brand, product_current_price, product_old_price,
       product_discount_amount, product_discount_percentage, product_has_discount, product_availability,
       product_measuring_unit, product_count, product_weight, product_image_url, product_has_image_url,
       product_ram, product_has_ram, product_storage, product_has_storage, timestamp_timezone,
       date_id, scrape_date, holyday_name, time_id
FROM cleaned_rows
