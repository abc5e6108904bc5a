-- Every record of every file as a list of fields, the header being record 0.
WITH tokens AS (
    SELECT file_id, unnest(parts) AS token, generate_subscripts(parts, 1) AS position
    FROM (
        SELECT file_id,
               regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10),
                   '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS parts
        FROM seller_files)),
placed AS (
    SELECT *, regexp_replace(token, '(,|\r?\n)$', '') AS written,
           count(*) FILTER (NOT ends_with(token, ',')) OVER (
               PARTITION BY file_id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM tokens)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line) - 1 AS record_no,
       list(if(starts_with(written, '"'), replace(written[2:-2], '""', '"'), written) ORDER BY position) AS fields
FROM placed GROUP BY file_id, line HAVING count(*) > 1 OR min(written) != ''
