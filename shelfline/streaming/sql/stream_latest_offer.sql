-- uses: streamed_offers
SELECT DISTINCT ON (seller, offer_key)
       seller, offer_key, message_id, event_time, product_current_price, product_old_price, product_availability
FROM streamed_offers WHERE time_status = 'ok' ORDER BY event_time DESC, message_id DESC
