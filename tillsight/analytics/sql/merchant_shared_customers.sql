-- Each merchant's five closest others, by brute force.
WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_id) AS customers
    FROM (SELECT DISTINCT merchant_id, customer_id FROM ($clean_sales) WHERE customer_id IS NOT NULL)
)
SELECT a.merchant_id, b.merchant_id AS other_merchant_id,
       row_number() OVER (PARTITION BY a.merchant_id ORDER BY count(*) DESC, b.merchant_id)::INT
           AS "position",
       count(*) AS shared_customers, count(*) / (a.customers + b.customers - count(*)) AS overlap
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant_id <> b.merchant_id
GROUP BY a.merchant_id, a.customers, b.merchant_id, b.customers
QUALIFY "position" <= 5
