-- Profit by number of installments when the default risk recurs with each.
SELECT *, if(installments > 1, 1 - pow(1 - 0.229, installments), 0) AS default_probability,
       total_revenue * (0.25 - 0.5 * default_probability) AS net_profit,
       net_profit / total_revenue AS profit_margin,
       total_revenue * (0.25 - 0.5 * if(installments > 1, 0.229, 0)) AS flat_net_profit
FROM (SELECT installments, sum(purchase_amount) AS total_revenue FROM ($clean_sales) GROUP BY ALL)
