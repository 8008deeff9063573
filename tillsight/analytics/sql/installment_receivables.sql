-- Every part of every sale, summed by merchant and due month; plans of unknown length apart.
WITH sales AS (
    SELECT merchant_id, purchase_amount, date_trunc('month', purchase_date) AS bought,
           if(installments > 1, installments, 1) AS n
    FROM ($clean_sales)
), parts AS (
    SELECT merchant_id, bought, (bought + to_months(k::INTEGER - 1))::DATE AS due_month,
           purchase_amount / n AS amount,
           CASE WHEN n = 1 OR 2 * k <= n THEN 0 WHEN 2 * k = n + 1 THEN 0.1145 ELSE 0.229 END AS lost
    FROM (SELECT *, unnest(range(1, n + 1)) AS k FROM sales WHERE n < 999)
), months AS (
    SELECT merchant_id, due_month, sum(amount) AS amount_due, sum(amount * lost) AS expected_loss
    FROM parts GROUP BY ALL
)
SELECT *, amount_due - expected_loss AS expected_cash,
       (SELECT coalesce(sum(amount), 0) FROM parts p
        WHERE p.merchant_id = m.merchant_id AND p.bought <= m.due_month
          AND p.due_month > m.due_month) AS outstanding
FROM months m
UNION ALL
SELECT merchant_id, NULL, sum(purchase_amount), sum(purchase_amount) * 0.1145,
       sum(purchase_amount) * (1 - 0.1145), NULL
FROM sales WHERE n >= 999 GROUP BY merchant_id
