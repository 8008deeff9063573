-- Every sale once, with its merchant and a category.
SELECT s.* REPLACE (coalesce(s.category, 'Unknown category') AS category),
       coalesce(n.merchant_name, s.merchant_id) AS merchant
FROM (SELECT * FROM historical_transactions $only_sales) s
LEFT JOIN ($merchant_names) n ON n.merchant_id = s.merchant_id
