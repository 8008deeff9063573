-- The payments that pass every rule but that on amounts, on either side of each round amount.
WITH bounds AS (
    SELECT step * pow(10, power) AS bound FROM range(14) p(power), unnest([1, 2, 5]) s(step)
    UNION ALL SELECT 0
), payments AS (
    SELECT DISTINCT $business_key, if(abs(purchase_amount) <= 5e13, purchase_amount, 0) AS money
    FROM historical_transactions
    WHERE authorized_flag = 'Y' AND ($is_complete) AND ($date_in_range)
)
SELECT bound,
       count(*) FILTER (purchase_amount <= bound) AS sales_up_to,
       coalesce(sum(money) FILTER (purchase_amount <= bound), 0) AS revenue_up_to,
       count(*) FILTER (purchase_amount > bound) AS sales_above,
       coalesce(sum(money) FILTER (purchase_amount > bound), 0) AS revenue_above
FROM bounds, payments
GROUP BY bound
