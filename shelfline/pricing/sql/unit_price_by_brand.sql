-- uses: fact_product, dim_product
SELECT product_subcategory, lower(product_brand) AS product_brand, base_unit, count(*) AS fact_rows,
       min(price / quantity) AS min_unit_price, median(price / quantity) AS median_unit_price,
       max(price / quantity) AS max_unit_price
FROM (
    SELECT product_sk, product_current_price AS price, product_measuring_unit AS unit,
           CASE WHEN unit IN ('Kilogram', 'Gram') THEN 'kg' WHEN unit IN ('Liter', 'Milliliter') THEN 'l'
                WHEN unit = 'Piece' THEN 'piece' END AS base_unit,
           CASE WHEN unit IN ('Kilogram', 'Liter') THEN product_weight
                WHEN unit IN ('Gram', 'Milliliter') THEN product_weight / 1000
                WHEN unit = 'Piece' THEN product_count END AS quantity
    FROM fact_product)
JOIN dim_product USING (product_sk)
WHERE isfinite(quantity) AND quantity > 0 AND isfinite(price) AND price > 0
GROUP BY ALL
