-- uses: profiled_listings
SELECT listing_id,
       coalesce(image, 'missing_url') AS product_image_url,
       if(image IS NULL OR image = 'N/A', 0, 1) AS product_has_image_url,
       coalesce(ram, 'unknown') AS product_ram,
       if(ram IS NULL OR lower(ram) = 'unknown', 0, 1) AS product_has_ram,
       coalesce(disk, 'unknown') AS product_storage,
       if(disk IS NULL OR lower(disk) = 'unknown', 0, 1) AS product_has_storage
FROM (
    SELECT listing_id, product_ram AS ram, product_storage AS disk, CASE
               WHEN image_handling = 'placeholder' AND product_image_url ILIKE '%placeholder%' THEN NULL
               WHEN image_handling = 'unknown' AND product_image_url = 'unknown' THEN NULL
               ELSE product_image_url END AS image
    FROM profiled_listings)
