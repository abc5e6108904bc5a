-- uses: offer_daily_prices
SELECT *, price / greatest(previous_price, next_price) AS spike_factor
FROM (
    SELECT product_seller, product_url, product_name, scrape_date, price,
           lag(price) OVER offer AS previous_price, lead(price) OVER offer AS next_price
    FROM offer_daily_prices
    WINDOW offer AS (PARTITION BY product_seller, product_url, product_name ORDER BY scrape_date))
WHERE price / previous_price >= 20 AND price / next_price >= 20
