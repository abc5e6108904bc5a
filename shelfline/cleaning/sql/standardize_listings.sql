-- uses: profiled_listings
SELECT *, product_seller = 'zajiloo' AS product_is_platform_seller
FROM (
    SELECT listing_id,
           if(${is_missing: title}, 'unknown_product', title) AS product_name,
           if(${is_missing: product_url}, 'unknown', product_url) AS product_url,
           if(${is_missing: shop}, 'unknown_seller', shop) AS product_seller,
           if(${is_missing: timestamp_timezone}, 'unknown', timestamp_timezone) AS timestamp_timezone
    FROM (SELECT *, if(keep_csv_product_seller, product_seller, seller) AS shop FROM profiled_listings))
