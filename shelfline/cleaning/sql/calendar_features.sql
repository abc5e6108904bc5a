-- uses: resolve_event_time
SELECT listing_id, strftime(d, '%Y%m%d')::BIGINT AS date_id, d AS scrape_date,
       day(d)::INT AS day_of_month, year(d)::INT AS year_number, month(d)::INT AS month_number,
       quarter(d)::INT AS quarter_number, monthname(d) AS month_name, dayname(d) AS day_name,
       isodow(d)::INT AS day_of_week, dayofyear(d)::INT AS day_of_year, week(d)::INT AS week_of_year,
       day_name IN ('Friday', 'Saturday') AS is_weekend,
       (holiday IS NOT NULL)::INT AS is_holyday, coalesce(holiday, 'N/A') AS holyday_name,
       NOT is_weekend AS is_workday, day(last_day(make_date(year(d), 2, 1))) = 29 AS is_leap_year,
       month(d - 1) != month(d) AS is_month_start, month(d + 1) != month(d) AS is_month_end,
       quarter(d - 1) != quarter(d) AS is_quarter_start, quarter(d + 1) != quarter(d) AS is_quarter_end,
       year(d - 1) != year(d) AS is_year_start, year(d + 1) != year(d) AS is_year_end,
       day_name = 'Monday' AS is_week_start, day_name = 'Sunday' AS is_week_end,
       ['Winter', 'Spring', 'Summer', 'Autumn'][month(d) % 12 // 3 + 1] AS season,
       season = 'Winter' AS is_winter, season = 'Spring' AS is_spring,
       season = 'Summer' AS is_summer, season = 'Autumn' AS is_autumn
FROM (SELECT listing_id, left(local_time, 10) AS iso, iso::DATE AS d FROM resolve_event_time)
LEFT JOIN (
    SELECT left(date_iso, 10) AS iso, arg_min(holiday_name, entry_no) AS holiday FROM holiday_calendar GROUP BY ALL
) USING (iso)
