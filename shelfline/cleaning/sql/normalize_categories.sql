-- uses: normalize_text, brand_noise
WITH signals AS (
    SELECT listing_id, kind, unnest(forms) AS form, unnest([1, 2, 3]) AS turn
    FROM (
        SELECT listing_id, 'category' AS kind, [category_form, subcategory_form, title_form] AS forms
        FROM normalize_text
        UNION ALL
        SELECT listing_id, 'subcategory', [subcategory_form, category_form, title_form] FROM normalize_text)),
kept AS (
    SELECT * FROM signals WHERE form IS NOT NULL AND (turn = 3 OR form NOT IN (FROM brand_noise))),
by_alias AS (
    SELECT term_kind, regexp_replace(lower(term), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS label,
           min(target_value) AS target
    FROM taxonomy_terms GROUP BY ALL),
by_rule AS (
    SELECT kind, form, arg_min(target_value, priority) AS target
    FROM (SELECT DISTINCT kind, form FROM kept)
    JOIN taxonomy_rules ON rule_kind = kind AND regexp_matches(form, regex_pattern)
    GROUP BY ALL),
resolved AS (
    SELECT listing_id, kind, turn, coalesce(if(turn < 3, a.target, NULL), r.target) AS target
    FROM kept
    LEFT JOIN by_rule r USING (kind, form)
    LEFT JOIN by_alias a ON term_kind = kind || '_alias' AND label = form)
SELECT listing_id,
       arg_min(target, turn) FILTER (kind = 'category' AND target IS NOT NULL) AS product_category,
       arg_min(target, turn) FILTER (kind = 'subcategory' AND target IS NOT NULL) AS product_subcategory
FROM normalize_text LEFT JOIN resolved USING (listing_id) GROUP BY listing_id
