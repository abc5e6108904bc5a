-- uses: reply_entries
SELECT call_id, entry_no::INT AS entry_no, target_column,
       entry ->> '$.input_key' AS input_key, entry ->> '$.predicted_value' AS predicted_value
FROM (
    SELECT call_id, target_column, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM reply_entries)
WHERE (entry ->> '$.input_key') IS NOT NULL
