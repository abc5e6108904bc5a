-- The JSON topic's messages, each cleaned as of the end of its slot, which must not lie after the time of the run.
-- Every message is a run of its own, so repeats stay.
-- uses: streamed_listings
WITH event_times AS (WITH raw_listings AS (FROM streamed_listings) FROM ${resolve_event_time}),
clocked AS (
    SELECT s.* REPLACE (
        listing_id AS run_date, least(event_time, run_date + INTERVAL 3 MINUTE)::VARCHAR AS scraping_time)
    FROM streamed_listings s JOIN event_times USING (listing_id))
SELECT * EXCLUDE (listing_id, seller, run_date) FROM (WITH raw_listings AS (FROM clocked) FROM ${cleaned_rows})
