coalesce(lower(trim($1, ' ')), '') IN
    ('', 'nan', 'none', 'null', 'na', 'n/a', 'n\a', 'n.a', 'undefined', 'unknown', 'not available', '-', '--')
