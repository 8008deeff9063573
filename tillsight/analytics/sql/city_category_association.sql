-- Chi-square in its closed form, n * (sum of observed^2 / (row total * column total) - 1).
SELECT sales_count, city_count, category_count,
       if(k > 1, sales_count * greatest(inertia, 0), NULL) AS chi_square,
       if(k > 1, sqrt(greatest(inertia, 0) / (k - 1)), NULL) AS cramers_v
FROM (SELECT coalesce(sum(sales_count), 0)::BIGINT AS sales_count,
             count(DISTINCT city_id) AS city_count, count(DISTINCT category) AS category_count,
             least(count(DISTINCT city_id), count(DISTINCT category)) AS k,
             fsum(l.sales_count * lift) / sum(l.sales_count) - 1 AS inertia
      FROM ($city_category_lift) l)
