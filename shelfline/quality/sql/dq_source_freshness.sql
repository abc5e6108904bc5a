SELECT if(grouping(product_seller) = 1, 'table', 'seller') AS check_level, product_seller,
       max(scrape_date) AS newest_date, (DATE '2026-09-28' - newest_date)::INT AS age_days,
       CASE WHEN age_days IS NULL OR age_days > 7 THEN 'error' WHEN age_days > 3 THEN 'warn' ELSE 'pass' END AS status,
       count(*) FILTER (scrape_date > DATE '2026-09-28') AS future_rows
FROM staged_listings GROUP BY ROLLUP (product_seller)
