WITH observations AS (
    SELECT 'product_brand' AS target_column, product_name,
           if(${is_missing: product_brand}, NULL, nullif(lower(product_brand), 'unbranded')) AS known
    FROM staged_listings
    UNION ALL
    SELECT 'product_brand', title, NULL FROM raw_listings)
SELECT product_name, known_value AS known_brand, data_split FROM ${split_names}
