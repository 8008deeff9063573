-- The closing clauses of a query that keeps one row per valid, approved payment.
WHERE authorized_flag = 'Y' AND ($is_valid)
QUALIFY row_number() OVER (
    PARTITION BY $business_key
    ORDER BY state_id, category NULLS LAST, merchant_category_id NULLS LAST,
             subsector_id NULLS LAST, month_lag NULLS LAST) = 1
