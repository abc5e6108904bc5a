-- uses: offer_weekly_prices
SELECT *, 100 * product(weekly_ratio) OVER (PARTITION BY product_category ORDER BY week_start) AS price_index
FROM (
    SELECT w.product_category, w.week_start, count(*) AS matched_offers, geomean(w.price / e.price) AS weekly_ratio
    FROM offer_weekly_prices w JOIN offer_weekly_prices e USING (product_seller, product_url, product_name)
    WHERE e.week_start = w.week_start - 7
    GROUP BY w.product_category, w.week_start)
