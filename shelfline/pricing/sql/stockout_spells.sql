-- uses: offer_daily_prices
SELECT product_seller, product_url, product_name, min(scrape_date) AS first_date, max(scrape_date) AS last_date,
       count(*) AS scraped_days, last(next_date ORDER BY scrape_date) AS restocked_date
FROM (
    SELECT *, sum(product_availability) OVER w AS spell, lead(scrape_date) OVER w AS next_date
    FROM offer_daily_prices WHERE product_availability IN (0, 1)
    WINDOW w AS (PARTITION BY product_seller, product_url, product_name ORDER BY scrape_date))
WHERE product_availability = 0
GROUP BY product_seller, product_url, product_name, spell
