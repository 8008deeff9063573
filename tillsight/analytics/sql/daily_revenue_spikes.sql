-- The days with more than twice the mean revenue of the 28 before.
WITH daily AS (
    SELECT city_id, purchase_date::DATE AS sale_date, count(*) AS sales_count,
           round(sum(purchase_amount) * 100)::BIGINT AS cents
    FROM ($clean_sales) GROUP BY ALL
)
SELECT d.city_id, d.sale_date, d.cents / 100 AS revenue, d.sales_count,
       sum(b.cents) / 2800 AS baseline, d.cents * 28 / nullif(sum(b.cents), 0) AS ratio
FROM daily d
JOIN daily b ON b.city_id = d.city_id AND d.sale_date - b.sale_date BETWEEN 1 AND 28
GROUP BY d.city_id, d.sale_date, d.cents, d.sales_count
HAVING count(*) >= 14 AND d.cents * 28 > 2 * sum(b.cents)
