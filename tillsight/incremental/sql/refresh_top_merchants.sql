-- The leading merchants without and with the feed.
WITH old_places AS ($ranked_merchants),
together AS ($all_payment_rows),
new_places AS (
    WITH historical_transactions AS (SELECT * FROM together) SELECT * FROM ($ranked_merchants)
)
SELECT strftime(month_start, '%b %Y') AS month, city_id, merchant,
       if(o.place <= 5, o.place, NULL) AS old_rank, if(n.place <= 5, n.place, NULL) AS new_rank,
       n.revenue AS purchase_total, n.sales_count AS no_of_sales
FROM new_places n LEFT JOIN old_places o USING (month_start, city_id, merchant)
WHERE n.place <= 5 OR o.place <= 5
