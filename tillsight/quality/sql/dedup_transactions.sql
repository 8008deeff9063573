-- The preferred copy of each payment, and the number of its copies.
SELECT *, count(*) OVER (PARTITION BY $business_key) AS copies
FROM historical_transactions
QUALIFY row_number() OVER (
    PARTITION BY $business_key
    ORDER BY authorized_flag IS DISTINCT FROM 'Y', state_id NULLS LAST, category NULLS LAST,
             merchant_category_id NULLS LAST, subsector_id NULLS LAST, month_lag NULLS LAST,
             authorized_flag NULLS LAST) = 1
