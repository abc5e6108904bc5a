SELECT *, ${signature: name_key} AS signature
FROM (SELECT listing_id, ${name_key: title} AS name_key FROM raw_listings)
