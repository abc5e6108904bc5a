-- DuckDB has no HTML decoder, so only the references that the lists use are resolved here.
SELECT DISTINCT noise_value
FROM (
    SELECT trim(regexp_replace(replace(lower(replace(replace(term, '&#39;', ''''), '&amp;', '&')), '&', ' & '),
                               '[^\p{L}\p{N}&'']+', ' ', 'g'), ' ') AS noise_value
    FROM taxonomy_terms WHERE term_kind = 'brand_noise')
WHERE NOT ${is_missing: noise_value}
