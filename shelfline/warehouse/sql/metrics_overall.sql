-- uses: fact_product
SELECT metrics.* FROM (SELECT ${six_metrics: f} AS metrics FROM fact_product f)
