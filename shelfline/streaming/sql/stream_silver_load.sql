-- uses: streamed_listings
WITH raw_listings AS (FROM streamed_listings)
SELECT * RENAME (listing_id AS message_id, run_date AS slot_start) FROM ${clean_listings}
