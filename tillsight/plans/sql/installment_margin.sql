-- Profit by number of installments under a flat default rate.
SELECT *, coalesce(installments > 1, false) AS is_installment,
       total_revenue * if(is_installment, 1 - 0.229 * 0.5, 1) AS revenue_collected,
       total_revenue * 0.75 AS cost_of_goods,
       revenue_collected - cost_of_goods AS net_profit,
       if(total_revenue > 0, net_profit / total_revenue, 0) AS profit_margin
FROM (SELECT installments, fsum(purchase_amount) AS total_revenue, count(*) AS total_transactions,
             favg(purchase_amount) AS avg_amount
      FROM ($clean_sales) GROUP BY installments)
