WITH answers AS (
    SELECT target_column, predicted_value, count(*) AS entries FROM prediction_cache GROUP BY ALL),
judged AS (
    SELECT target_column, predicted_value, entries, min(term) AS nearest, CASE
               WHEN ${is_missing: predicted_value} THEN 'missing'
               WHEN bool_or(term = predicted_value) THEN 'valid'
               WHEN count(term) > 0 THEN 'repairable'
               ELSE 'invalid' END AS status
    FROM answers LEFT JOIN taxonomy_terms
      ON term_kind = CASE target_column WHEN 'product_category' THEN 'canonical_category'
                                        WHEN 'product_subcategory' THEN 'canonical_subcategory'
                                        WHEN 'product_brand' THEN 'canonical_brand' END
     AND lower(trim(term, ' ')) = lower(trim(predicted_value, ' '))
    GROUP BY target_column, predicted_value, entries)
SELECT target_column, predicted_value, status,
       CASE status WHEN 'valid' THEN predicted_value WHEN 'repairable' THEN nearest END AS canonical_value, entries
FROM judged
