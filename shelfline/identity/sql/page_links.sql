-- Every pair of product pages that share a name, each page with itself included.
WITH pages AS (
    FROM (
        SELECT DISTINCT product_url, product_name FROM staged_listings
        WHERE NOT ${is_missing: product_url} AND NOT ${is_missing: product_name} AND product_name != 'unknown_product')
    QUALIFY count(*) OVER (PARTITION BY product_url) <= 20)
SELECT DISTINCT a.product_url, b.product_url AS neighbour FROM pages a JOIN pages b USING (product_name)
