-- uses: dedup_listings, listing_features, fill_from_cache
SELECT listing_id, seller, run_date, listing_features.* EXCLUDE (listing_id),
       if(${is_missing: product_category}, NULL, product_category) AS product_category,
       if(${is_missing: product_subcategory}, NULL, product_subcategory) AS product_subcategory,
       if(${is_missing: product_brand}, NULL, product_brand) AS product_brand
FROM dedup_listings JOIN listing_features USING (listing_id) JOIN fill_from_cache USING (listing_id)
