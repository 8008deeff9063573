-- Each subsector's richest city, category, month and hour, and its margin.
WITH sales AS (
    SELECT *, month(purchase_date)::INT AS month_num, hour(purchase_date)::INT AS clock_hour
    FROM ($clean_sales)
), weighed AS (
    SELECT *, round(sum(purchase_amount) OVER (PARTITION BY subsector_id, city_id), 2) AS of_city,
           round(sum(purchase_amount) OVER (PARTITION BY subsector_id, category), 2) AS of_category,
           round(sum(purchase_amount) OVER (PARTITION BY subsector_id, month_num), 2) AS of_month,
           round(sum(purchase_amount) OVER (PARTITION BY subsector_id, clock_hour), 2) AS of_hour
    FROM sales
)
SELECT subsector_id, sum(purchase_amount) AS total_revenue,
       first(city_id ORDER BY of_city DESC, city_id) AS best_city_id,
       first(category ORDER BY of_category DESC, category) AS best_category,
       first(month_num ORDER BY of_month DESC, month_num) AS best_month_num,
       first(clock_hour ORDER BY of_hour DESC, clock_hour) AS best_hour,
       sum(if(installments > 1, purchase_amount, 0)) / sum(purchase_amount) AS installment_share,
       0.25 - 0.229 * 0.5 * installment_share AS profit_margin
FROM weighed
GROUP BY subsector_id
