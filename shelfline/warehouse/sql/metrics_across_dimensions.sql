-- uses: facts_with_attributes
SELECT * EXCLUDE (metrics), metrics.*
FROM (
    SELECT product_seller, product_category, is_weekend, is_holyday, part_of_day, ${six_metrics: f} AS metrics
    FROM facts_with_attributes f GROUP BY ALL)
