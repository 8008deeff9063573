-- Each category's quartiles, its upper fence and the sales above it.
WITH placed AS (
    SELECT category, purchase_amount, count(*) OVER (PARTITION BY category) AS n,
           row_number() OVER (PARTITION BY category ORDER BY purchase_amount) AS place
    FROM ($clean_sales)
), quartiles AS (
    SELECT category, count(*) AS sales_count,
           min(purchase_amount) FILTER (place = ceil(0.25 * n)) AS q1,
           min(purchase_amount) FILTER (place = ceil(0.5 * n)) AS median,
           min(purchase_amount) FILTER (place = ceil(0.75 * n)) AS q3
    FROM placed GROUP BY category
), fences AS (
    SELECT *, round(q3 + 3 * (q3 - q1), 2) AS upper_fence FROM quartiles
)
SELECT f.*, count(*) FILTER (purchase_amount > upper_fence) AS outlier_count,
       coalesce(sum(purchase_amount) FILTER (purchase_amount > upper_fence), 0) AS outlier_revenue
FROM fences f JOIN placed p ON p.category = f.category
GROUP BY ALL
