coalesce(nullif(trim(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace($1,
        '\b\d+ ?(kg|g|gm|ml|l|m|cm|mm|inch|oz)\b', ' ', 'g'),
        '\b(pack|set|bundle|box) *(of)? *\d+\b', ' ', 'g'),
        '\b\d+\b', ' ', 'g'),
        ' +', ' ', 'g'), ' '), ''), $1)
