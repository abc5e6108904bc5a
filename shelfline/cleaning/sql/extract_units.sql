WITH sizes AS (
    SELECT listing_id, if(${is_missing: product_weight}, regexp_extract(title,
        '(?i)\d+(\.\d+)?\s*(kg|kilograms?|g|gm|grams?|m|ml|milliliter|l|liters?|pcs?|piece)\b'), product_weight) AS size
    FROM raw_listings),
parts AS (
    SELECT listing_id, lower(regexp_extract(size, '[A-Za-z]+')) AS code,
           try_cast(regexp_extract(size, '\d+(\.\d+)?') AS DOUBLE) AS n
    FROM sizes)
SELECT listing_id, CASE
           WHEN code IN ('kg', 'kilogram', 'kilograms') THEN 'Kilogram'
           WHEN code IN ('g', 'gm', 'gram', 'grams') THEN 'Gram'
           WHEN code IN ('m', 'ml', 'milliliter') THEN 'Milliliter'
           WHEN code IN ('l', 'liter', 'liters') THEN 'Liter'
           WHEN code IN ('pc', 'pcs', 'piece') OR ${is_missing: code} THEN 'Piece'
           ELSE upper(code[1]) || code[2:] END AS product_measuring_unit,
       if(product_measuring_unit = 'Piece', coalesce(n, 1), 1) AS product_count,
       if(product_measuring_unit = 'Piece', 0, coalesce(n, 0)) AS product_weight
FROM parts
