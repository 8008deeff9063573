-- The categories that are another spelling of a more frequent one. Unlike the Unicode collation,
-- this folding does not equate letters of different width or ligatures with their parts.
SELECT category,
       first(category) OVER (PARTITION BY strip_accents(lower(trim(category, ' ')))
                             ORDER BY sales_count DESC, category) AS usual_category,
       sales_count, revenue
FROM (SELECT category, count(*) AS sales_count, sum(purchase_amount) AS revenue
      FROM ($clean_sales) GROUP BY category)
QUALIFY category <> usual_category
