-- uses: dim_product, dim_seller, dim_date, dim_time, fact_product
WITH cells AS (
    ${cells_of: dim_product} UNION ALL ${cells_of: dim_seller} UNION ALL ${cells_of: dim_date}
    UNION ALL ${cells_of: dim_time} UNION ALL ${cells_of: fact_product})
SELECT table_name, column_name, test_name, count(*) FILTER (failed) AS failures FROM ${tested_cells} GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'unique', count(text) FILTER (n > 1)
FROM (SELECT table_name, column_name, text, count(*) AS n FROM cells GROUP BY ALL)
WHERE column_name = 'fact_id' OR (table_name != 'fact_product' AND column_name IN (
    'product_sk', 'product_url', 'seller_sk', 'product_seller', 'date_id', 'scrape_date', 'time_id'))
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'relationships', count(text) FILTER (known IS NULL)
FROM cells
LEFT JOIN (SELECT DISTINCT column_name, text, true AS known FROM cells WHERE table_name != 'fact_product')
    USING (column_name, text)
WHERE table_name = 'fact_product' AND column_name IN ('product_sk', 'seller_sk', 'date_id', 'time_id')
GROUP BY ALL
