-- uses: profiled_listings
SELECT listing_id,
       CASE WHEN price_strategy = 'swap_fix' AND was < cur THEN was
            WHEN price_strategy IN ('swap_fix', 'text_discount', 'int_percent') THEN coalesce(cur, 0)
            ELSE cur END AS product_current_price,
       CASE price_strategy
            WHEN 'swap_fix' THEN if(was < cur, cur, coalesce(was, cur, 0))
            WHEN 'text_discount' THEN coalesce(was, CASE
                WHEN regexp_matches(lower(product_discount), 'egp|pound|جنيه') THEN cur + amount
                WHEN contains(product_discount, '%') AND amount != 100 THEN cur / (1 - amount / 100) END, cur, 0)
            WHEN 'int_percent' THEN coalesce(was, CASE
                WHEN digits IS NULL THEN coalesce(cur, 0)
                WHEN digits != 100 THEN coalesce(cur, 0) / (1 - digits / 100) END)
            ELSE was END AS product_old_price
FROM (
    SELECT *, ${parsed_price: product_current_price} AS cur, ${parsed_price: product_old_price} AS was,
           try_cast(regexp_extract(product_discount, '\d+(\.\d+)?') AS DOUBLE) AS amount,
           try_cast(regexp_extract(product_discount, '\d+') AS DOUBLE) AS digits
    FROM profiled_listings)
