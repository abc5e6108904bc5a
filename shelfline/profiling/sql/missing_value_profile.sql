SELECT seller, column_name, count(*) AS total_rows, count(*) - count(text) AS null_rows,
       count(*) FILTER (${is_missing: text}) AS missing_rows
FROM raw_listings UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (listing_id, seller, run_date))))
GROUP BY ALL
