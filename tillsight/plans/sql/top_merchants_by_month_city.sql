-- The five leading merchants of each month and city.
SELECT strftime(month_start, '%b %Y') AS month, city_id, merchant, revenue AS purchase_total,
       sales_count AS no_of_sales
FROM ($ranked_merchants)
WHERE place <= 5
