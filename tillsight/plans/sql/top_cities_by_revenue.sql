-- The ten richest cities.
SELECT city_id, fsum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
       favg(purchase_amount) AS avg_ticket
FROM ($clean_sales)
GROUP BY city_id
ORDER BY round(total_revenue, 2) DESC, city_id
LIMIT 10
