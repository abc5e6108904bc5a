WITH spellings AS (
    SELECT lower(trim(product_brand, ' ')) AS spelling, count(*) AS listing_rows
    FROM raw_listings WHERE NOT ${is_missing: product_brand} GROUP BY ALL),
known AS (
    SELECT lower(trim(term, ' ')) AS spelling,
           min(term) FILTER (term_kind = 'canonical_brand') AS canonical,
           min(target_value) FILTER (term_kind = 'brand_alias') AS aliased
    FROM taxonomy_terms GROUP BY ALL)
SELECT spelling, coalesce(canonical, aliased) AS canonical_brand,
       CASE WHEN canonical IS NOT NULL THEN 'canonical'
            WHEN aliased IS NOT NULL THEN 'alias'
            ELSE 'none' END AS matched_by,
       listing_rows
FROM spellings LEFT JOIN known USING (spelling)
