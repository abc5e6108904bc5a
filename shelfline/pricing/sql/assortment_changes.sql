-- uses: offer_weekly_prices
SELECT product_seller, week_start, previous_week, len(present) AS offers,
       len(present) - len(list_intersect(present, earlier)) AS added,
       len(earlier) - len(list_intersect(present, earlier)) AS dropped
FROM (
    SELECT *, lag(week_start) OVER w AS previous_week, coalesce(lag(present) OVER w, []) AS earlier
    FROM (
        SELECT product_seller, week_start, list(md5(product_url) || product_name) AS present
        FROM offer_weekly_prices GROUP BY ALL)
    WINDOW w AS (PARTITION BY product_seller ORDER BY week_start))
