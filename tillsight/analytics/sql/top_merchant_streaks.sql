-- Runs of consecutive months among a city's top five.
WITH marked AS (
    SELECT *, date_diff('month', lag(month_start) OVER earlier, month_start) > 1 AS after_break
    FROM ($ranked_merchants) WHERE place <= 5
    WINDOW earlier AS (PARTITION BY city_id, merchant ORDER BY month_start)
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER earlier AS run FROM marked
    WINDOW earlier AS (PARTITION BY city_id, merchant ORDER BY month_start)
)
SELECT city_id, merchant, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS month_count, min(place) AS best_rank, sum(revenue) AS revenue
FROM numbered
GROUP BY city_id, merchant, run
