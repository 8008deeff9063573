-- Every merchant's totals and place in each month and city.
SELECT *, row_number() OVER (PARTITION BY month_start, city_id
                             ORDER BY round(revenue, 2) DESC, merchant)::INT AS place
FROM (SELECT date_trunc('month', purchase_date)::DATE AS month_start, city_id, merchant,
             fsum(purchase_amount) AS revenue, count(*) AS sales_count
      FROM ($clean_sales) GROUP BY ALL)
