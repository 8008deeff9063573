-- Revenue and volume by month of the year.
SELECT month(purchase_date)::INT AS month_num, fsum(purchase_amount) AS total_revenue,
       count(*) AS total_transactions
FROM ($clean_sales)
GROUP BY ALL
