-- uses: rekey_prediction_cache
WITH history AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM staged_listings),
cells AS (
    SELECT row_no, product_name, target_column, stored,
           ${is_missing: stored} OR (target_column = 'product_brand' AND stored = 'unbranded') AS gap
    FROM (SELECT row_no, product_name, product_category, product_subcategory, product_brand FROM history)
    UNPIVOT INCLUDE NULLS (stored FOR target_column IN (product_category, product_subcategory, product_brand))),
names AS (
    SELECT product_name, target_column, ${normal_form: product_name} AS form,
           if(target_column = 'product_brand', name_key, ${signature: name_key}) AS cache_key
    FROM (SELECT DISTINCT product_name, target_column, ${name_key: product_name} AS name_key FROM cells WHERE gap)
    WHERE NOT ${is_missing: product_name} AND product_name != 'unknown_product'),
candidates AS (
    SELECT product_name, target_column, arg_min_null(target_value, priority) AS filling, 'rule' AS source
    FROM names JOIN taxonomy_rules ON 'product_' || rule_kind = target_column AND regexp_matches(form, regex_pattern)
    WHERE target_column != 'product_brand'
    GROUP BY product_name, target_column
    UNION ALL
    SELECT product_name, target_column, predicted_value, 'cache'
    FROM names JOIN rekey_prediction_cache USING (target_column, cache_key)),
fillings AS (
    SELECT DISTINCT ON (product_name, target_column) *, true AS gap
    FROM candidates WHERE NOT ${is_missing: filling} ORDER BY source DESC),
repaired AS (
    SELECT row_no, list(coalesce(filling, stored) ORDER BY target_column) AS texts,
           list(coalesce(source, if(gap, 'open', 'stored')) ORDER BY target_column) AS sources
    FROM cells LEFT JOIN fillings USING (product_name, target_column, gap) GROUP BY row_no)
SELECT product_url, product_name, product_seller, date_id, time_id,
       texts[2] AS product_category, texts[3] AS product_subcategory, texts[1] AS product_brand,
       sources[2] AS category_source, sources[3] AS subcategory_source, sources[1] AS brand_source,
       product_seller IS NOT NULL AND coalesce(h.product_category, h.product_subcategory) IS NULL
           AND coalesce(texts[2], texts[3]) IS NOT NULL AS recovered
FROM history h JOIN repaired USING (row_no)
