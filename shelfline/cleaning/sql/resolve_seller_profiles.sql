-- uses: profiled_listings
SELECT seller, registered, price_strategy, availability_strategy, image_handling, brand_strategy, dedup_key,
       keep_csv_product_seller, count(*) AS listing_rows
FROM profiled_listings GROUP BY ALL
