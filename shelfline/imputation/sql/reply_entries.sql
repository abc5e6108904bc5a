WITH stripped AS (
    SELECT *, regexp_replace(trim(regexp_replace(response_text, '^\s+|\s+$', '', 'g'), '`'), '^json', '') AS body
    FROM model_calls),
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS reply FROM stripped)
SELECT *, CASE
           WHEN json_type(reply) = 'ARRAY' THEN json_extract(reply, '$[*]')
           WHEN json_type(json_extract(reply, '$.*')[1]) = 'ARRAY'
               THEN json_extract(json_extract(reply, '$.*')[1], '$[*]')
           WHEN json_type(reply) = 'OBJECT' THEN [reply] END AS entries
FROM parsed
