-- uses: staging_rows
SELECT DISTINCT ON (date_id)
       date_id, scrape_date, day_of_month, year_number, month_number, quarter_number, month_name, day_name,
       day_of_week, day_of_year, week_of_year, is_weekend, is_holyday, holyday_name, is_workday, is_leap_year,
       is_month_start, is_month_end, is_quarter_start, is_quarter_end, is_year_start, is_year_end,
       is_week_start, is_week_end, season, is_winter, is_spring, is_summer, is_autumn
FROM staging_rows ORDER BY ALL NULLS LAST
