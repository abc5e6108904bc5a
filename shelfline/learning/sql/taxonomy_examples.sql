WITH observations AS (
    SELECT target_column, product_name, if(${is_missing: text}, NULL, text) AS known
    FROM staged_listings UNPIVOT INCLUDE NULLS (text FOR target_column IN (product_category, product_subcategory)))
FROM ${split_names}
