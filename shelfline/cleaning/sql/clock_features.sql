-- uses: resolve_event_time
SELECT listing_id, strftime(t, '%H%M%S')::INT AS time_id,
       strftime(t, '%I:%M:%S') AS time_12, strftime(t, '%H:%M:%S') AS time_24,
       strftime(t, '%I')::INT AS hour_12, hour(t)::INT AS hour_24,
       minute(t)::INT AS minute_of_hour, second(t)::INT AS second_of_minute,
       strftime(t, '%p') AS meridiem, meridiem = 'AM' AS is_am, meridiem = 'PM' AS is_pm,
       CASE WHEN hour(t) BETWEEN 5 AND 11 THEN 'morning' WHEN hour(t) BETWEEN 12 AND 16 THEN 'afternoon'
            WHEN hour(t) BETWEEN 17 AND 20 THEN 'evening' ELSE 'night' END AS part_of_day,
       part_of_day = 'morning' AS is_morning, part_of_day = 'afternoon' AS is_afternoon,
       part_of_day = 'evening' AS is_evening, part_of_day = 'night' AS is_night,
       time_24 = '12:00:00' AS is_noon, time_24 = '00:00:00' AS is_midnight, is_noon AS is_midday
FROM (SELECT listing_id, local_time::TIMESTAMP AS t FROM resolve_event_time)
