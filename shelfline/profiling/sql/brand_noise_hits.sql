-- uses: brand_noise, normalize_text
SELECT noise_value,
       (SELECT count(*) FROM normalize_text WHERE category_form = noise_value) AS category_hits,
       (SELECT count(*) FROM normalize_text WHERE subcategory_form = noise_value) AS subcategory_hits
FROM brand_noise
