-- uses: grown_staging, streamed_listings
WITH staged_listings AS (
    FROM grown_staging
    UNION ALL BY NAME
    (WITH raw_listings AS (FROM streamed_listings)
     SELECT * EXCLUDE (listing_id, seller, run_date) FROM ${cleaned_rows}))
SELECT product_seller, month_id, metrics.*
FROM (
    SELECT product_seller, floor(date_id / 100)::BIGINT AS month_id, ${six_metrics: f} AS metrics
    FROM ${fact_product} f JOIN (SELECT DISTINCT seller_sk, product_seller FROM ${dim_seller}) USING (seller_sk)
    GROUP BY product_seller, month_id)
