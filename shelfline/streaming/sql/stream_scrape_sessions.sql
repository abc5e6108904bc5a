WITH marked AS (
    SELECT message_key AS seller, ${utc_time: broker_time} AS t,
           epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY message_key ORDER BY broker_time) > 600000000 AS starts
    FROM listing_messages WHERE message_key != '')
SELECT seller, min(t) AS session_start, max(t) AS session_end, count(*) AS messages
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY seller ORDER BY t) AS session FROM marked)
GROUP BY seller, session
