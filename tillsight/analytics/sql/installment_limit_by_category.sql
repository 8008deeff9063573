-- Revenue and profit of each category under each limit on the length of plans.
WITH sales AS (
    SELECT category, purchase_amount, if(installments > 1, installments, 1) AS parts,
           if(customer_id IS NULL, NULL,
              max(purchase_amount / parts) OVER (PARTITION BY customer_id)) AS means
    FROM ($clean_sales)
), limited AS (
    SELECT l.category, l.parts AS max_installments, least(s.parts, l.parts) AS length,
           if(s.parts <= l.parts OR purchase_amount / means - 1e-6 <= l.parts,
              purchase_amount, 0) AS kept
    FROM (SELECT category, parts FROM sales UNION SELECT category, 1 FROM sales) l
    JOIN sales s ON s.category = l.category
), outcomes AS (
    SELECT category, max_installments, sum(kept) AS kept_revenue,
           sum(kept * (0.25 - 0.5 * if(length > 1, 1 - pow(1 - 0.229, length / 12), 0))) AS net_profit
    FROM limited GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY category
                             ORDER BY round(net_profit, 2) DESC, max_installments) = 1 AS is_best
FROM outcomes
