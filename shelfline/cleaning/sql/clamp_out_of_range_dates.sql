SELECT listing_id, if(clamped, TIMESTAMP '2027-01-04', t) AS scraped_at, scraped_at::DATE AS scraped_on, clamped
FROM (
    SELECT listing_id,
           CASE WHEN regexp_full_match(scraping_time, '\d{4,5}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(scraping_time AS TIMESTAMP) END AS t,
           coalesce(year(t) NOT BETWEEN 1 AND 9999, false) AS clamped
    FROM raw_listings)
