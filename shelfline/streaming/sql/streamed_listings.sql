-- The usable messages in the shape of raw listings: the message id is the listing id, and the slot is the run.
-- uses: stream_bronze_sink
SELECT message_id AS listing_id, make_timestamp(epoch_us(broker_time) // 180000000 * 180000000) AS run_date,
       * EXCLUDE (message_id, decoded)
FROM stream_bronze_sink WHERE decoded AND seller != ''
