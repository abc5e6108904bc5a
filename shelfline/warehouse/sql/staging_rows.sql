SELECT DISTINCT * REPLACE (if(scrape_date > DATE '2027-01-04', DATE '2027-01-04', scrape_date) AS scrape_date)
FROM staged_listings
WHERE product_name IS NOT NULL AND product_seller IS NOT NULL
  AND coalesce(product_category, product_subcategory) IS NOT NULL
