list_transform(
    [regexp_replace(
        replace(replace(regexp_replace(lower(trim($1, ' ')), '&amp;amp;|&amp;', '&', 'g'), '+', ' plus '), '&', ' & '),
        '[^a-z0-9&'']+', ' ', 'g')],
    lambda spaced: CASE
        WHEN spaced NOT IN ('', ' ', 'nan', 'none', 'null', 'na', 'undefined', 'unknown', 'not available')
        THEN trim(spaced, ' ') END)[1]
