-- The three richest hours of each category.
SELECT category, printf('%02d00', clock_hour) AS hour
FROM (SELECT category, hour(purchase_date) AS clock_hour, sum(purchase_amount) AS revenue
      FROM ($clean_sales) GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY round(revenue, 2) DESC, clock_hour) <= 3
