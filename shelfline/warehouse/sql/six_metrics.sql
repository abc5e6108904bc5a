struct_pack(
    fact_rows := count($1.fact_id),
    avg_product_price := avg($1.product_current_price),
    max_product_price := max($1.product_current_price),
    min_product_price := min($1.product_current_price),
    sum_of_discounts := sum($1.product_discount_amount),
    avg_discount_percentage := avg($1.product_discount_percentage),
    total_products_listed := sum($1.product_count))
