-- uses: fact_product, time_spine
SELECT date_day, metrics.*
FROM (
    SELECT date_day, ${six_metrics: f} AS metrics
    FROM time_spine LEFT JOIN fact_product f ON date_id = strftime(date_day, '%Y%m%d')::BIGINT
    GROUP BY date_day)
