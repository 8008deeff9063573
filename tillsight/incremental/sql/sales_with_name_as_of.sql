-- Each sale of the feed with its merchant's name at the time.
WITH sales AS (
    SELECT $business_key, feed_id FROM transaction_feed $only_sales
)
SELECT s.* EXCLUDE (feed_id),
       coalesce(CASE WHEN u.update_id IS NULL THEN n.merchant_name
                     WHEN NOT u.is_deleted THEN u.merchant_name END, s.merchant_id) AS merchant,
       u.update_id
FROM sales s
LEFT JOIN ($merchant_names) n ON n.merchant_id = s.merchant_id
LEFT JOIN merchant_updates u ON u.merchant_id = s.merchant_id AND u.updated_at <= s.purchase_date
QUALIFY row_number() OVER (PARTITION BY s.feed_id ORDER BY u.updated_at DESC, u.update_id DESC) = 1
