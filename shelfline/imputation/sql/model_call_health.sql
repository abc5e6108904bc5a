-- uses: reply_entries
SELECT ${utc_time: called_at}::DATE AS call_date, target_column, CASE
           WHEN reply IS NOT NULL THEN 'readable'
           WHEN response_text IS NOT NULL THEN 'unreadable'
           WHEN regexp_matches(error_text, 'per day|daily', 'i') THEN 'daily_quota'
           WHEN regexp_matches(error_text, '^429|rate limit|too many requests', 'i') THEN 'rate_limited'
           WHEN regexp_matches(error_text, '^(401|403)') THEN 'access_denied'
           WHEN regexp_matches(error_text, 'timed out|timeout', 'i') THEN 'timeout'
           ELSE 'failed' END AS outcome,
       count(*) AS calls, coalesce(sum(len(entries)), 0)::BIGINT AS entries
FROM reply_entries GROUP BY ALL
