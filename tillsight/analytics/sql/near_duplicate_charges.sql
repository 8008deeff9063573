-- Runs of equal charges at most five minutes apart.
WITH marked AS (
    SELECT *, purchase_date - lag(purchase_date) OVER same > INTERVAL 300 SECONDS AS after_pause
    FROM ($clean_sales) WHERE customer_id IS NOT NULL
    WINDOW same AS (PARTITION BY customer_id, merchant_id, purchase_amount ORDER BY purchase_date)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER same AS run FROM marked
    WINDOW same AS (PARTITION BY customer_id, merchant_id, purchase_amount ORDER BY purchase_date)
)
SELECT customer_id, merchant_id, purchase_amount, min(purchase_date) AS first_at,
       max(purchase_date) AS last_at, count(*) AS charges,
       (count(*) - 1) * purchase_amount AS excess_amount
FROM numbered
GROUP BY customer_id, merchant_id, purchase_amount, run
HAVING count(*) > 1
