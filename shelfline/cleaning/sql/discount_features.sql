-- uses: normalize_prices
SELECT listing_id,
       if(gap > 0, gap, 0) AS product_discount_amount,
       if(gap > 0, gap / nullif(product_old_price, 0) * 100, 0) AS product_discount_percentage,
       if(gap > 0, 1, 0) AS product_has_discount
FROM (SELECT *, product_old_price - product_current_price AS gap FROM normalize_prices)
