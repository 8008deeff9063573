-- Revenue and volume by hour of the day.
SELECT hour(purchase_date)::INT AS hour, fsum(purchase_amount) AS total_revenue,
       count(*) AS total_transactions
FROM ($clean_sales)
GROUP BY ALL
