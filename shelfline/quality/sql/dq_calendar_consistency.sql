-- uses: dim_date
SELECT 'season_matches_month' AS check_name, date_id FROM dim_date
WHERE NOT list_contains(
    MAP {'Winter': [12, 1, 2], 'Spring': [3, 4, 5], 'Summer': [6, 7, 8], 'Autumn': [9, 10, 11]}[season], month_number)
UNION ALL
SELECT 'quarter_matches_month', date_id FROM dim_date
WHERE quarter_number BETWEEN 1 AND 4 AND quarter_number != ceil(month_number / 3)
UNION ALL
SELECT 'weekend_matches_day', date_id FROM dim_date WHERE is_weekend = (day_name NOT IN ('Friday', 'Saturday'))
UNION ALL
SELECT 'one_season_flag', date_id FROM dim_date
WHERE len([flag FOR flag IN [is_winter, is_spring, is_summer, is_autumn] IF flag]) != 1
