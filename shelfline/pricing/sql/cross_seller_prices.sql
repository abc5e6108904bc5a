-- uses: offer_daily_prices
SELECT name_key, count(*) AS sellers, min(price) AS min_price, avg(price) AS avg_price, max(price) AS max_price,
       first(product_seller ORDER BY price, product_seller) AS cheapest_seller
FROM (
    SELECT DISTINCT ON (name_key, product_seller) ${name_key: product_name} AS name_key, product_seller, price
    FROM offer_daily_prices ORDER BY scrape_date DESC, price)
WHERE name_key NOT IN ('', 'unknown_product')
GROUP BY name_key HAVING count(*) >= 2
