-- Every raw row with its merchant and a category.
SELECT t.* REPLACE (coalesce(t.category, 'Unknown category') AS category),
       coalesce(n.merchant_name, t.merchant_id) AS merchant
FROM historical_transactions t
LEFT JOIN ($merchant_names) n ON n.merchant_id = t.merchant_id
