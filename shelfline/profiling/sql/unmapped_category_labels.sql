-- uses: normalize_categories
SELECT lower(trim(r.product_category, ' ')) AS raw_label, count(*) AS listing_rows, count(DISTINCT seller) AS sellers,
       min(run_date) AS first_run, max(run_date) AS last_run
FROM raw_listings r JOIN normalize_categories c USING (listing_id)
WHERE c.product_category IS NULL AND NOT ${is_missing: r.product_category}
GROUP BY ALL
