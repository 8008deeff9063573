-- The sales of a city outside its most frequent state.
WITH places AS (
    SELECT city_id, state_id, count(*) AS sales_count, sum(purchase_amount) AS revenue
    FROM ($clean_sales) GROUP BY ALL
), cities AS (
    SELECT city_id, first(state_id ORDER BY sales_count DESC, state_id) AS usual_state_id,
           sum(sales_count) AS city_sales
    FROM places GROUP BY city_id
)
SELECT places.*, usual_state_id, sales_count / city_sales AS city_share
FROM places JOIN cities USING (city_id)
WHERE state_id <> usual_state_id
