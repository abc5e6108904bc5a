-- uses: normalize_text
WITH hits AS (
    SELECT priority, n, priority = min(priority) OVER (PARTITION BY title_form, rule_kind) AS won
    FROM (SELECT title_form, count(*) AS n FROM normalize_text GROUP BY ALL)
    JOIN taxonomy_rules ON regexp_matches(title_form, regex_pattern))
SELECT priority, rule_kind, target_value,
       coalesce(sum(n), 0)::BIGINT AS matched_rows, coalesce(sum(n) FILTER (won), 0)::BIGINT AS won_rows
FROM taxonomy_rules LEFT JOIN hits USING (priority) GROUP BY ALL
