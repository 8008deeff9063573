-- Every raw row with its disposition.
SELECT *, CASE
    WHEN NOT ($is_complete) THEN 'malformed'
    WHEN row_number() OVER (
        PARTITION BY ($is_complete), $business_key
        ORDER BY authorized_flag IS DISTINCT FROM 'Y', state_id, category NULLS LAST,
                 merchant_category_id NULLS LAST, subsector_id NULLS LAST, month_lag NULLS LAST,
                 authorized_flag NULLS LAST) > 1 THEN 'duplicate'
    WHEN NOT ($date_in_range) THEN 'invalid_timestamp'
    WHEN NOT ($amount_in_range) THEN 'outlier_amount'
    WHEN authorized_flag IS DISTINCT FROM 'Y' THEN 'denied'
    ELSE 'clean' END AS disposition
FROM historical_transactions
