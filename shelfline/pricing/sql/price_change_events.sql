-- uses: offer_daily_prices
SELECT *, (price - previous_price) / previous_price * 100 AS change_pct
FROM (
    SELECT product_seller, product_url, product_name, scrape_date,
           lag(scrape_date) OVER w AS previous_date, lag(price) OVER w AS previous_price, price
    FROM offer_daily_prices WINDOW w AS (PARTITION BY product_seller, product_url, product_name ORDER BY scrape_date))
WHERE price != previous_price
