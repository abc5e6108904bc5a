-- uses: fact_product
WITH verdicts AS (
    SELECT fact_id, product_sk, date_id, time_id,
           flag = 1 AND abs(amount - gap) > 0.01 AS amount_matches_prices,
           flag = 1 AND was > 0 AND abs(percentage - gap / was * 100) > 0.5 AS percentage_matches_prices,
           flag = 1 AND (amount <= 0 OR percentage <= 0) AS flag_has_positive_values,
           flag = 0 AND (amount != 0 OR percentage != 0) AS no_discount_is_zero
    FROM (
        SELECT *, product_has_discount AS flag, product_discount_amount AS amount, product_old_price AS was,
               product_discount_percentage AS percentage, product_old_price - product_current_price AS gap
        FROM fact_product))
SELECT check_name, fact_id, product_sk, date_id, time_id
FROM verdicts UNPIVOT (failed FOR check_name IN (COLUMNS(* EXCLUDE (fact_id, product_sk, date_id, time_id))))
WHERE failed
