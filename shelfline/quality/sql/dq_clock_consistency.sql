-- uses: dim_time
SELECT 'am_pm' AS check_name, time_id FROM dim_time
WHERE is_am = is_pm OR NOT CASE meridiem WHEN 'AM' THEN is_am WHEN 'PM' THEN is_pm END
UNION ALL
SELECT 'one_part_of_day_flag', time_id FROM dim_time
WHERE len([flag FOR flag IN [is_morning, is_afternoon, is_evening, is_night] IF flag]) != 1
