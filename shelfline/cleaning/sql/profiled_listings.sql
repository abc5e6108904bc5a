SELECT r.*,
       p.seller IS NOT NULL AS registered,
       coalesce(p.price_strategy, 'swap_fix') AS price_strategy,
       coalesce(p.availability_strategy, 'price_fillna') AS availability_strategy,
       coalesce(p.image_handling, 'basic') AS image_handling,
       coalesce(p.brand_strategy, 'combine_first') AS brand_strategy,
       coalesce(p.dedup_key, 'product_url') AS dedup_key,
       coalesce(p.keep_csv_product_seller, false) AS keep_csv_product_seller
FROM raw_listings r LEFT JOIN seller_profiles p ON r.seller = p.seller
