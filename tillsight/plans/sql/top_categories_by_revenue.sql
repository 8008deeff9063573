-- The ten richest categories.
SELECT category, fsum(purchase_amount) AS total_revenue, count(*) AS total_transactions
FROM ($clean_sales)
GROUP BY category
ORDER BY round(total_revenue, 2) DESC, category
LIMIT 10
