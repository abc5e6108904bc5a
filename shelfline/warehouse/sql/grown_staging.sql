-- uses: cleaned_rows
FROM staged_listings UNION ALL BY NAME SELECT * EXCLUDE (listing_id, seller, run_date) FROM cleaned_rows
