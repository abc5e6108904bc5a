-- uses: streamed_offers
SELECT seller, scrape_date, count(*) AS messages,
       count(*) FILTER (${cairo_time: broker_time}::DATE > scrape_date) AS late_messages,
       avg(product_current_price) AS avg_product_price, min(product_current_price) AS min_product_price,
       max(product_current_price) AS max_product_price, sum(product_discount_amount) AS sum_of_discounts
FROM (SELECT *, left(local_time, 10)::DATE AS scrape_date FROM streamed_offers WHERE time_status = 'ok')
GROUP BY seller, scrape_date
