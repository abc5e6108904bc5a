-- uses: resolve_event_time
WITH cells AS (
    SELECT seller, unnest(['product_current_price', 'product_old_price', 'scraping_time']) AS column_name,
           unnest([product_current_price, product_old_price, scraping_time]) AS text,
           unnest([${parsed_price: product_current_price} IS NULL, ${parsed_price: product_old_price} IS NULL,
                   time_status = 'unreadable']) AS unparsed
    FROM raw_listings JOIN resolve_event_time USING (listing_id))
SELECT seller, column_name, count(*) AS total_rows, count(bad) AS unreadable_rows, min(bad) AS example
FROM (SELECT *, if(unparsed AND NOT ${is_missing: text}, text, NULL) AS bad FROM cells)
GROUP BY seller, column_name HAVING unreadable_rows > 0
