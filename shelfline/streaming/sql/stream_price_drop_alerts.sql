-- uses: streamed_offers
SELECT *, (previous_price - price) / previous_price * 100 AS drop_pct
FROM (
    SELECT message_id, seller, offer_key, broker_time,
           lag(product_current_price) OVER (
               PARTITION BY seller, offer_key ORDER BY broker_time, message_id) AS previous_price,
           product_current_price AS price
    FROM streamed_offers WHERE product_current_price > 0 AND offer_key NOT IN ('unknown', 'unknown_product'))
WHERE price < previous_price
