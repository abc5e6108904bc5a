-- uses: page_links, product_identity_groups
WITH RECURSIVE own AS (
    SELECT product_url, product_category FROM staged_listings WHERE NOT ${is_missing: product_category}
    GROUP BY product_url, product_category
    QUALIFY row_number() OVER (PARTITION BY product_url ORDER BY count(*) DESC, product_category) = 1),
walks AS (
    SELECT *, 0 AS hops FROM own
    UNION
    SELECT neighbour, product_category, hops + 1
    FROM walks JOIN page_links USING (product_url) JOIN product_identity_groups USING (product_url)
    WHERE hops < group_size)
SELECT DISTINCT ON (product_url) product_url, product_category, hops
FROM product_identity_groups LEFT JOIN walks USING (product_url)
ORDER BY hops, product_category
