-- uses: rule_values, fill_from_cache, dedup_listings
WITH states AS (
    SELECT r.product_category AS raw_category, v.product_category AS rule_category,
           f.product_category AS filled_category,
           r.product_brand AS raw_brand, v.product_brand AS rule_brand, f.product_brand AS filled_brand,
           unnest(generate_series(1, if(listing_id IN (SELECT listing_id FROM dedup_listings), 16, 12))) AS n
    FROM raw_listings r JOIN rule_values v USING (listing_id) JOIN fill_from_cache f USING (listing_id)),
counts AS (
    SELECT n, count(*) AS row_count,
           count(*) FILTER (${is_missing: if(n < 5, raw_category, if(n < 8, rule_category, filled_category))}) AS categories,
           count(*) FILTER (${is_missing: if(n < 7, raw_brand, if(n < 8, rule_brand, filled_brand))}) AS brands
    FROM states GROUP BY n)
SELECT n::INT AS step_no, step_name, coalesce(row_count, 0) AS row_count,
       coalesce(categories, 0) AS missing_category, coalesce(brands, 0) AS missing_brand
FROM (
    SELECT unnest(generate_series(1, 16)) AS n, unnest([
        'standardize', 'prices', 'discounts', 'availability', 'categories', 'units', 'brand', 'impute',
        'fill_defaults', 'date', 'time', 'drop_temporaries', 'dedup', 'cast', 'tag', 'drop_unneeded']) AS step_name)
LEFT JOIN counts USING (n)
