-- uses: facts_with_attributes
SELECT dimension_name, dimension_value, metrics.*
FROM (
    SELECT dimension_name, attributes ->> dimension_name AS dimension_value, ${six_metrics: f} AS metrics
    FROM (
        SELECT *, to_json(a) AS attributes, unnest([
            'product_availability', 'product_has_discount', 'product_brand', 'product_category', 'product_subcategory',
            'product_has_image_url', 'product_has_ram', 'product_has_storage', 'product_seller',
            'product_is_platform_seller', 'day_name', 'month_name', 'is_weekend', 'is_holyday', 'season',
            'part_of_day', 'meridiem']) AS dimension_name
        FROM facts_with_attributes a) f
    GROUP BY dimension_name, dimension_value)
