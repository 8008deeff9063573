-- The sales at exactly midnight, and the rank of that hour with and without them.
WITH hours AS (
    SELECT category, hour(purchase_date) AS hour,
           count(*) FILTER (is_bare) AS date_only_count,
           sum(purchase_amount) FILTER (is_bare) AS date_only_revenue,
           sum(purchase_amount) AS booked,
           coalesce(sum(purchase_amount) FILTER (NOT is_bare), 0) AS timed
    FROM (SELECT *, purchase_date::TIME = TIME '00:00:00' AS is_bare FROM ($clean_sales))
    GROUP BY ALL
)
SELECT category, date_only_count, date_only_revenue, date_only_revenue / booked AS hour_share,
       (rank() OVER (PARTITION BY category ORDER BY round(booked, 2) DESC))::INT AS hour_rank,
       (rank() OVER (PARTITION BY category ORDER BY round(timed, 2) DESC))::INT AS corrected_rank
FROM hours
QUALIFY date_only_count > 0
