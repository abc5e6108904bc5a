SELECT call_id,
       if(length(safe) > 1500,
          left(safe, 1500) || chr(10) || '... [truncated — ' || length(safe) || ' total chars]',
          safe) AS safe_text,
       safe != error_text AS masked, length(safe) > 1500 AS truncated
FROM (
    SELECT *, regexp_replace(regexp_replace(error_text, 'gsk_[A-Za-z0-9]{20,}', 'gsk_***REDACTED***', 'g'),
                             '((?i:bearer)\s+)[A-Za-z0-9._-]{20,}', '\1***REDACTED***', 'g') AS safe
    FROM model_calls WHERE error_text IS NOT NULL)
