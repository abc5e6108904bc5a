-- uses: profiled_listings, normalize_prices
SELECT listing_id, if(CASE
           WHEN availability_strategy = 'stock_string' THEN regexp_matches(stock, 'in_stock|true|1|available')
           WHEN availability_strategy != 'price_positive' AND regexp_full_match(stock, '\s*(t|true|y|yes|1)\s*')
               THEN true
           WHEN availability_strategy != 'price_positive' AND regexp_full_match(stock, '\s*(f|false|n|no|0)\s*')
               THEN false
           ELSE product_current_price > 0 END, 1, 0) AS product_availability
FROM (SELECT listing_id, availability_strategy, lower(product_availability) AS stock FROM profiled_listings)
JOIN normalize_prices USING (listing_id)
