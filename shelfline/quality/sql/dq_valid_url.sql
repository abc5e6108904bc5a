SELECT column_name, bad_value, count(*) AS failing_rows
FROM staged_listings UNPIVOT (bad_value FOR column_name IN (product_url, product_image_url))
WHERE NOT regexp_matches(bad_value, '^https?://')
GROUP BY ALL
