-- The twenty busiest merchants and their busiest cities.
SELECT merchant, first(city_id ORDER BY n DESC, city_id) AS city_id,
       sum(n)::BIGINT AS total_transactions
FROM (SELECT merchant, city_id, count(*) AS n FROM ($clean_sales) GROUP BY ALL)
GROUP BY merchant
ORDER BY total_transactions DESC, merchant
LIMIT 20
