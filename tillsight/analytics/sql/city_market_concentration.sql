-- The top-five share and the sum of squared shares in each month and city.
SELECT month_start, city_id, sum(revenue) AS revenue, count(*) AS merchant_count,
       list_sum(max(part, 5)) AS top5_share, sum(part * part) AS concentration
FROM (SELECT *, revenue / sum(revenue) OVER (PARTITION BY month_start, city_id) AS part
      FROM ($ranked_merchants))
GROUP BY month_start, city_id
