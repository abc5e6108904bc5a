-- uses: staging_rows, fact_product
WITH source_grains AS (SELECT DISTINCT product_url, date_id, time_id FROM staged_listings),
     kept_grains AS (SELECT DISTINCT product_url, date_id, time_id FROM staging_rows)
SELECT *, source_rows = fact_rows AS passed
FROM (
    SELECT (SELECT count(*) FROM source_grains) AS source_rows,
           (SELECT count(*) FROM (FROM source_grains EXCEPT FROM kept_grains)) AS filtered_out,
           (SELECT count(*) FROM kept_grains WHERE product_url IS NULL OR date_id IS NULL OR time_id IS NULL)
               AS null_key_grains,
           (SELECT count(*) FROM fact_product) AS fact_rows)
