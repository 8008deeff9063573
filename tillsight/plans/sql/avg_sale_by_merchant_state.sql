-- The mean sale of each merchant in each state. Nine decimals keep equal means equal.
SELECT merchant, state_id, round(favg(purchase_amount), 9) AS average_amount
FROM ($clean_sales)
GROUP BY merchant, state_id
