-- uses: dim_product, grown_staging
SELECT rebuilt.*, CASE
           WHEN rebuilt IS NOT DISTINCT FROM earlier THEN 'unchanged'
           WHEN earlier.product_name IS NULL THEN 'inserted'
           ELSE 'updated' END AS merge_action
FROM (WITH staged_listings AS (FROM grown_staging) FROM ${dim_product}) rebuilt
LEFT JOIN dim_product earlier ON rebuilt.product_url IS NOT DISTINCT FROM earlier.product_url
