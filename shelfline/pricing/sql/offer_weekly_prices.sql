-- uses: offer_daily_prices
SELECT DISTINCT ON (product_seller, product_url, product_name, week_start)
       *, date_trunc('week', scrape_date)::DATE AS week_start
FROM offer_daily_prices ORDER BY scrape_date DESC
