-- uses: profiled_listings, standardize_listings
SELECT max(listing_id) AS listing_id, seller, run_date, dedup_value, count(*) AS copies
FROM (
    SELECT listing_id, seller, run_date,
           CASE dedup_key WHEN 'product_url' THEN s.product_url
                          WHEN 'product_name' THEN s.product_name END AS dedup_value,
           CASE WHEN dedup_key NOT IN ('product_url', 'product_name') THEN listing_id END AS alone
    FROM profiled_listings JOIN standardize_listings s USING (listing_id))
GROUP BY seller, run_date, dedup_value, alone
