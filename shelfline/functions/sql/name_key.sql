trim(regexp_replace(
    replace(regexp_replace(lower(coalesce($1, '')), '&amp;amp;|&amp;', '&', 'g'), '+', ' plus '),
    '[^a-z0-9_&''\x{0600}-\x{06FF}]+', ' ', 'g'), ' ')
