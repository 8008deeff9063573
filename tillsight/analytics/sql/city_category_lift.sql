-- A category's share of a city's sales over its share of all sales.
SELECT *, sales_count / sum(sales_count) OVER (PARTITION BY city_id) AS city_share,
       sum(sales_count) OVER (PARTITION BY category) / sum(sales_count) OVER () AS market_share,
       city_share / market_share AS lift
FROM (SELECT city_id, category, count(*) AS sales_count FROM ($clean_sales) GROUP BY ALL)
