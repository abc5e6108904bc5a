-- Turns the table "choices" (listing_id, target_column, chosen, source) into one row per listing.
SELECT listing_id,
       coalesce(min(chosen) FILTER (target_column = 'product_category'), 'unknown') AS product_category,
       coalesce(min(chosen) FILTER (target_column = 'product_subcategory'), 'unknown') AS product_subcategory,
       coalesce(min(chosen) FILTER (target_column = 'product_brand'), 'unbranded') AS product_brand,
       min(source) FILTER (target_column = 'product_category') AS category_source,
       min(source) FILTER (target_column = 'product_subcategory') AS subcategory_source,
       min(source) FILTER (target_column = 'product_brand') AS brand_source
FROM choices GROUP BY listing_id
