-- Takes the table "cells" (table_name, row_no, column_name, text) and applies each column's tests to it.
WITH declared AS (
    SELECT *, try_cast(text AS DOUBLE) AS number, table_name = 'staged_listings' AS in_source, MAP {
               'product_discount_percentage': [0, 100], 'day_of_month': [1, 31], 'month_number': [1, 12],
               'year_number': if(in_source, [2026, 2028], [2024, 2030]), 'quarter_number': [1, 4],
               'day_of_week': [1, 7],
               'day_of_year': [1, 366], 'week_of_year': [1, 53], 'hour_24': [0, 23], 'hour_12': [0, 12],
               'minute_of_hour': [0, 59], 'second_of_minute': [0, 59]}[column_name] AS bounds, MAP {
               'month_name': [monthname(make_date(2024, n, 1)) FOR n IN range(1, 13)],
               'day_name': [dayname(make_date(2024, 1, n)) FOR n IN range(1, 8)],
               'season': ['Winter', 'Spring', 'Summer', 'Autumn'], 'meridiem': ['AM', 'PM'],
               'part_of_day': ['morning', 'afternoon', 'evening', 'night']}[column_name] AS allowed
    FROM cells)
SELECT table_name, row_no, column_name, test.name AS test_name, coalesce(test.failed, false) AS failed
FROM (
    SELECT table_name, row_no, column_name, unnest([
        {name: 'not_null', failed: text IS NULL,
         applies: column_name NOT IN ('product_category', 'product_subcategory', 'product_brand', 'holyday_name')
             AND NOT (in_source AND column_name IN (
                 'product_measuring_unit', 'product_ram', 'product_storage', 'time_12', 'time_24'))},
        {name: 'not_empty_string', failed: text IS NULL OR trim(text, ' ') = '',
         applies: column_name IN ('product_name', 'product_url', 'product_seller')
             OR (table_name = 'dim_product' AND column_name = 'product_sk')},
        {name: 'positive_value', failed: number < 0,
         applies: column_name IN ('product_current_price', 'product_discount_amount', 'product_discount_percentage',
                                  'product_weight', 'product_count')},
        {name: 'boolean_values', failed: text NOT IN ('0', '1', 'true', 'false'),
         applies: regexp_full_match(column_name,
             'product_availability|product_is_platform_seller|product_has_.*|is_.*')},
        {name: 'accepted_range', failed: number NOT BETWEEN bounds[1] AND bounds[2], applies: bounds IS NOT NULL},
        {name: 'accepted_values', failed: NOT list_contains(allowed, text), applies: allowed IS NOT NULL}]) AS test
    FROM declared)
WHERE test.applies
