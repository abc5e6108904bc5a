-- uses: profiled_listings, normalize_availability
SELECT seller, availability_strategy, lower(trim(r.product_availability, ' ')) AS stock_text,
       a.product_availability, count(*) AS listing_rows
FROM profiled_listings r JOIN normalize_availability a USING (listing_id)
WHERE list_contains(
    if(a.product_availability = 0,
       ['true', '1', 'yes', 'y', 'available', 'in stock', 'متوفر', 'متاح', 'موجود', 'عندنا'],
       ['f', 'false', 'n', 'no', '0', 'out of stock', 'sold out', 'unavailable', 'not available',
        'غير متوفر', 'غير متاح']),
    regexp_replace(stock_text, '[_-]', ' ', 'g'))
GROUP BY ALL
