-- uses: staging_rows
SELECT DISTINCT ON (time_id)
       time_id, time_12, time_24, hour_12, hour_24, minute_of_hour, second_of_minute, meridiem, is_am, is_pm,
       part_of_day, is_morning, is_afternoon, is_evening, is_night, is_noon, is_midnight, is_midday, timestamp_timezone
FROM staging_rows ORDER BY ALL NULLS LAST
