-- uses: page_links
WITH RECURSIVE reach AS (
    FROM page_links
    UNION
    SELECT reach.product_url, l.neighbour FROM reach JOIN page_links l ON l.product_url = reach.neighbour)
SELECT product_url, min(neighbour) AS group_url, count(*) AS group_size FROM reach GROUP BY product_url
