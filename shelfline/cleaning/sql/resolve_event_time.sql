WITH parts AS (
    SELECT listing_id, unnest(regexp_extract(trim(scraping_time, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hours', 'minutes']))
    FROM raw_listings),
instants AS (
    SELECT listing_id, CASE WHEN day >= '0001' THEN
               try_cast(day || ' ' || if(clock = '', '00:00:00', clock) AS TIMESTAMP)
               - to_minutes(coalesce(
                   if(sign = '-', -1, 1) * (try_cast(hours AS INT) * 60 + try_cast(minutes AS INT)), 0))
           END AS scraped, TIMESTAMP '2027-01-04' AS run_time
    FROM parts)
SELECT listing_id, if(scraped <= run_time, scraped, run_time) AS event_time,
       strftime(${cairo_time: event_time}, '%Y-%m-%d %H:%M:%S') AS local_time,
       CASE WHEN scraped <= run_time THEN 'ok'
            WHEN scraped > run_time THEN 'future'
            ELSE 'unreadable' END AS time_status
FROM instants
