-- uses: offer_daily_prices
SELECT *, (old_price - price) / old_price * 100 AS claimed_pct, (prior_high - price) / prior_high * 100 AS real_pct
FROM (
    SELECT product_seller, product_url, product_name, d.scrape_date, d.price, d.old_price,
           max(e.price) AS prior_high, count(*) AS prior_days
    FROM offer_daily_prices d JOIN offer_daily_prices e USING (product_seller, product_url, product_name)
    WHERE d.scrape_date - e.scrape_date BETWEEN 1 AND 30 AND isfinite(d.old_price) AND d.old_price > d.price
    GROUP BY ALL)
WHERE old_price > prior_high
