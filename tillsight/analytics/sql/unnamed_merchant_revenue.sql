-- The selling ids without a name.
SELECT merchant_id, if(merchant_id IN (SELECT merchant_id FROM merchants), 'no_name', 'not_listed')
           AS reason,
       count(*) AS sales_count, sum(purchase_amount) AS revenue, max(purchase_date) AS last_sale_at
FROM ($clean_sales) s
ANTI JOIN (SELECT merchant_id FROM merchants WHERE merchant_name IS NOT NULL) USING (merchant_id)
GROUP BY merchant_id
