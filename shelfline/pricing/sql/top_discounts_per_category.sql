-- uses: fact_product, dim_product
SELECT product_category,
       row_number() OVER (
           PARTITION BY product_category ORDER BY product_discount_percentage DESC, product_url)::INT AS deal_rank,
       product_url, product_name, product_current_price, product_discount_percentage
FROM (SELECT DISTINCT ON (product_sk) * FROM fact_product ORDER BY date_id DESC, time_id DESC)
JOIN dim_product USING (product_sk)
WHERE product_availability = 1 AND product_has_discount = 1
  AND isfinite(product_current_price) AND product_current_price > 0
  AND isfinite(product_discount_percentage) AND product_discount_percentage > 0
QUALIFY deal_rank <= 10
