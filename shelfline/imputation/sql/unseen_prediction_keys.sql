-- uses: waiting_listings
SELECT target_column, cache_key, count(*) AS listing_rows, min(title) AS example_title
FROM waiting_listings GROUP BY ALL
