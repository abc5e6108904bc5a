SELECT listing_id, CASE
           WHEN word IN ('true', '1', 'yes', 'y', 'available', 'in stock', 'متوفر', 'متاح', 'موجود', 'عندنا') THEN 1
           WHEN regexp_full_match(word, '[+-]?\d+(\.\d*)?') THEN coalesce(try_cast(split_part(word, '.', 1) AS INT), 0)
           ELSE 0 END AS flag
FROM (SELECT listing_id, lower(trim(product_availability, ' ')) AS word FROM raw_listings)
