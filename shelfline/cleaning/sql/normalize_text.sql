SELECT listing_id,
       ${normal_form: title} AS title_form,
       ${normal_form: product_category} AS category_form,
       ${normal_form: product_subcategory} AS subcategory_form,
       ${normal_form: product_brand} AS brand_form
FROM raw_listings
