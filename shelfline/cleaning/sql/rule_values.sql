-- The brand is extracted with the resolved categories in place of the seller's labels.
-- uses: normalize_categories
WITH relabelled AS (
    SELECT r.* REPLACE (c.product_category AS product_category, c.product_subcategory AS product_subcategory)
    FROM raw_listings r JOIN normalize_categories c USING (listing_id))
SELECT listing_id, title, product_category, product_subcategory, b.product_brand
FROM relabelled JOIN (WITH raw_listings AS (FROM relabelled) FROM ${extract_brand}) b USING (listing_id)
