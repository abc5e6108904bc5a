-- Takes the table "observations" (target_column, product_name, known) and gives each name its label and split.
WITH names AS (
    SELECT target_column, product_name, known, ${name_key: product_name} AS name_key
    FROM observations WHERE NOT ${is_missing: product_name} AND product_name != 'unknown_product'
    GROUP BY target_column, product_name, known
    QUALIFY row_number() OVER (PARTITION BY target_column, product_name ORDER BY count(known) DESC, known) = 1)
SELECT target_column, product_name, known AS known_value, ${data_split: signature} AS data_split
FROM (SELECT *, ${signature: name_key} AS signature FROM names)
