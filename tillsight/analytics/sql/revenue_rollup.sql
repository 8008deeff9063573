-- Revenue, sales and customers at four levels.
SELECT CASE grouping(state_id, city_id, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
       state_id, city_id, category, sum(purchase_amount) AS revenue, count(*) AS sales_count,
       count(DISTINCT customer_id) AS customer_count
FROM ($clean_sales)
GROUP BY ROLLUP (state_id, city_id, category)
HAVING count(*) > 0
