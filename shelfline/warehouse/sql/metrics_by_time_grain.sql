-- uses: fact_product
SELECT grain, period_start, metrics.*
FROM (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, ${six_metrics: f} AS metrics
    FROM (
        SELECT *, try_strptime(date_id::VARCHAR, '%Y%m%d') AS day,
               unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain
        FROM fact_product WHERE date_id BETWEEN 10000000 AND 99999999) f
    WHERE day IS NOT NULL
    GROUP BY grain, period_start)
