-- The best of all 24 x 24 daily spans that hold 80% of the revenue.
WITH takings AS (
    SELECT city_id, category, hour(purchase_date) AS clock_hour,
           round(sum(purchase_amount) * 100)::BIGINT AS cents
    FROM ($clean_sales) GROUP BY ALL
), spans AS (
    SELECT city_id, category, open_hour::INT AS open_hour, hours_open::INT AS hours_open,
           sum(if((clock_hour - open_hour + 24) % 24 < hours_open, cents, 0)) AS covered,
           sum(cents) AS total
    FROM (SELECT *, unnest(range(1, 25)) AS hours_open
          FROM (SELECT *, unnest(range(24)) AS open_hour FROM takings))
    GROUP BY ALL
)
SELECT city_id, category, open_hour, (open_hour + hours_open) % 24 AS close_hour, hours_open,
       covered / 100 AS covered_revenue
FROM spans
WHERE covered * 10 >= total * 8
QUALIFY row_number() OVER (PARTITION BY city_id, category
                           ORDER BY hours_open, covered DESC, open_hour) = 1
