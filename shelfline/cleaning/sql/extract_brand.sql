-- uses: profiled_listings, normalize_text, brand_noise
WITH chosen AS (
    SELECT listing_id, CASE
               WHEN brand_form IS NOT NULL THEN [brand_form, 'brand_column']
               WHEN category_form IN (FROM brand_noise) THEN [category_form, 'category_brand_noise']
               WHEN subcategory_form IN (FROM brand_noise) THEN [subcategory_form, 'subcategory_brand_noise']
               WHEN brand_strategy IN ('title_only', 'first_token', 'name_first_token')
                    AND length(word) >= 2 AND NOT ${is_missing: word} THEN [word, 'product_name_first_token']
               ELSE [NULL, 'llm_pending'] END AS choice
    FROM (SELECT *, rtrim(split_part(title_form, ' ', 1), '''') AS word FROM normalize_text)
    JOIN profiled_listings USING (listing_id))
SELECT listing_id,
       array_to_string([upper(part[1]) || part[2:] FOR part IN string_split(choice[1], ' ')], ' ') AS product_brand,
       choice[2] AS brand_source
FROM chosen
