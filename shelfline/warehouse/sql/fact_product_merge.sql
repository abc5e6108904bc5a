-- uses: fact_product, grown_staging
SELECT rebuilt.*, earlier.fact_id IS NULL AS is_new
FROM (WITH staged_listings AS (FROM grown_staging) FROM ${fact_product}) rebuilt
LEFT JOIN fact_product earlier USING (product_sk, date_id, time_id)
