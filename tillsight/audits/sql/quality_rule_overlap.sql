-- The rows for each combination of broken rules.
SELECT NOT ($is_complete) AS is_malformed,
       coalesce(NOT ($date_in_range), false) AS is_invalid_timestamp,
       coalesce(NOT ($amount_in_range), false) AS is_outlier_amount,
       authorized_flag IS DISTINCT FROM 'Y' AS is_denied,
       count(*) AS row_count
FROM historical_transactions
GROUP BY ALL
