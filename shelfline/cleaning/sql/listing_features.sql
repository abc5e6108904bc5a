-- Every staging column of every listing except category, subcategory and brand.
-- uses: standardize_listings, normalize_prices, discount_features, normalize_availability, extract_units
-- uses: presence_flags, calendar_features, clock_features
SELECT *
FROM standardize_listings
JOIN normalize_prices USING (listing_id)
JOIN discount_features USING (listing_id)
JOIN normalize_availability USING (listing_id)
JOIN extract_units USING (listing_id)
JOIN presence_flags USING (listing_id)
JOIN calendar_features USING (listing_id)
JOIN clock_features USING (listing_id)
