-- uses: csv_records
SELECT file_id, r.record_no, seller, len(r.fields) != len(h.fields) AS ragged,
       ${csv_field: title} AS title,
       ${csv_field: name} AS name,
       ${csv_field: product_current_price} AS product_current_price,
       ${csv_field: product_old_price} AS product_old_price,
       ${csv_field: product_discount} AS product_discount,
       ${csv_field: product_url} AS product_url,
       ${csv_field: product_image_url} AS product_image_url,
       ${csv_field: product_seller} AS product_seller,
       ${csv_field: product_availability} AS product_availability,
       ${csv_field: product_category} AS product_category,
       ${csv_field: product_subcategory} AS product_subcategory,
       ${csv_field: product_unit} AS product_unit,
       ${csv_field: product_weight} AS product_weight,
       ${csv_field: scraping_time} AS scraping_time,
       ${csv_field: timestamp_timezone} AS timestamp_timezone,
       ${csv_field: product_brand} AS product_brand,
       ${csv_field: product_ram} AS product_ram,
       ${csv_field: product_storage} AS product_storage
FROM seller_files JOIN csv_records r USING (file_id) JOIN csv_records h USING (file_id)
WHERE r.record_no > 0 AND h.record_no = 0
