-- Every valid payment once, denied unless a copy was approved.
SELECT $business_key, count(*) FILTER (authorized_flag = 'Y') = 0 AS is_denied
FROM historical_transactions
WHERE ($is_valid)
GROUP BY $business_key
