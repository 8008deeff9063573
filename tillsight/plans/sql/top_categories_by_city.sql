-- The three categories sold most often in each city.
SELECT city_id, category, count(*) AS category_count
FROM ($clean_sales)
GROUP BY city_id, category
QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, category) <= 3
