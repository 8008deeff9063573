-- The merchants as CSV gives them back: unchanged, except that empty text is null.
SELECT * REPLACE (
    nullif(merchant_name, '') AS merchant_name,
    nullif(merchant_id, '') AS merchant_id,
    nullif(merchant_group_id, '') AS merchant_group_id,
    nullif(most_recent_sales_range, '') AS most_recent_sales_range,
    nullif(most_recent_purchases_range, '') AS most_recent_purchases_range)
FROM merchants
