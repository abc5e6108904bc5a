SELECT message_id, message_key AS seller, ${utc_time: broker_time} AS broker_time, body IS NOT NULL AS decoded,
       unnest(json_transform(body, '{
           "title": "VARCHAR", "name": "VARCHAR", "product_current_price": "VARCHAR", "product_old_price": "VARCHAR",
           "product_discount": "VARCHAR", "product_url": "VARCHAR", "product_image_url": "VARCHAR",
           "product_seller": "VARCHAR", "product_availability": "VARCHAR", "product_category": "VARCHAR",
           "product_subcategory": "VARCHAR", "product_unit": "VARCHAR", "product_weight": "VARCHAR",
           "scraping_time": "VARCHAR", "timestamp_timezone": "VARCHAR", "product_brand": "VARCHAR",
           "product_ram": "VARCHAR", "product_storage": "VARCHAR"}'))
FROM (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM listing_messages)
