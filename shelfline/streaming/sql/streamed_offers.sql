-- uses: streamed_listings
WITH raw_listings AS (FROM streamed_listings)
SELECT listing_id AS message_id, seller, broker_time,
       if(dedup_key = 'product_name', s.product_name, s.product_url) AS offer_key,
       p.product_current_price, p.product_old_price, product_discount_amount, a.product_availability,
       event_time, local_time, time_status
FROM ${profiled_listings}
JOIN ${standardize_listings} s USING (listing_id)
JOIN ${normalize_prices} p USING (listing_id)
JOIN ${discount_features} USING (listing_id)
JOIN ${normalize_availability} a USING (listing_id)
JOIN ${resolve_event_time} USING (listing_id)
