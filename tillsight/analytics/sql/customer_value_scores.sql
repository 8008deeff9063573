-- Each customer's fifth by recency, frequency and spend.
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (SELECT customer_id, (DATE '2024-01-01' - max(purchase_date)::DATE)::INT AS recency_days,
             count(*) AS sales_count, round(sum(purchase_amount), 2) AS spend
      FROM ($clean_sales)
      WHERE customer_id IS NOT NULL AND purchase_date < DATE '2024-01-01'
      GROUP BY customer_id)
