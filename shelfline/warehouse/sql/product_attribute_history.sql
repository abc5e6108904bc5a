-- uses: staging_rows
WITH moments AS (
    SELECT DISTINCT ON (product_url, date_id, time_id)
           product_url, date_id, time_id, product_name, product_brand, product_category, product_subcategory
    FROM staging_rows
    WHERE product_url IS NOT NULL AND date_id IS NOT NULL AND time_id IS NOT NULL
    ORDER BY ALL NULLS LAST),
starts AS (
    SELECT *, [product_name, product_brand, product_category, product_subcategory] AS attributes
    FROM moments
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_url ORDER BY date_id, time_id))
SELECT product_url, row_number() OVER w AS version_no,
       product_name, product_brand, product_category, product_subcategory,
       date_id AS from_date_id, time_id AS from_time_id,
       lead(date_id) OVER w AS to_date_id, lead(time_id) OVER w AS to_time_id,
       lead(date_id) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY product_url ORDER BY date_id, time_id)
