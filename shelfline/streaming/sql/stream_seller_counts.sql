-- uses: stream_bronze_sink
SELECT make_timestamp(epoch_us(broker_time) // 180000000 * 180000000) AS slot_start, seller,
       count(*) AS messages, count(*) FILTER (NOT decoded) AS undecoded,
       seller IN (SELECT seller FROM seller_profiles) AS registered
FROM stream_bronze_sink WHERE seller != '' GROUP BY slot_start, seller
