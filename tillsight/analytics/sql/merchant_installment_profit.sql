-- The installment model applied to each merchant.
SELECT *, plan_revenue * 0.229 * 0.5 AS default_loss,
       0.25 * (cash_revenue + plan_revenue) - default_loss AS net_profit,
       net_profit / (cash_revenue + plan_revenue) AS profit_margin,
       plan_revenue * 0.1355 / 0.25 AS break_even_cash
FROM (SELECT merchant, sum(if(installments > 1, 0, purchase_amount)) AS cash_revenue,
             sum(if(installments > 1, purchase_amount, 0)) AS plan_revenue
      FROM ($clean_sales) GROUP BY merchant)
