-- The lines of the report's extract of each result.
WITH outputs(output_name, shown) AS (
    VALUES ('question_1', 30),
           ('question_2', 20),
           ('question_3', 30),
           ('question_4_popular_merchants', 20),
           ('question_4_category_correlation', 20),
           ('question_5_cities', 20),
           ('question_5_categories', 20),
           ('question_5_monthly_patterns', 20),
           ('question_5_hourly_patterns', 20),
           ('question_5_installment_analysis', 20)
), result_rows(output_name, place, titles, cells) AS (
    SELECT 'question_1',
           row_number() OVER (ORDER BY month, city_id, round(purchase_total, 2) DESC, merchant),
           $markdown_cells
    FROM ($top_merchants_by_month_city)
    UNION ALL
    SELECT 'question_2',
           row_number() OVER (ORDER BY average_amount DESC, merchant, state_id),
           $markdown_cells
    FROM ($avg_sale_by_merchant_state)
    UNION ALL
    SELECT 'question_3',
           row_number() OVER (ORDER BY category, hour),
           $markdown_cells
    FROM ($peak_hours_by_category)
    UNION ALL
    SELECT 'question_4_popular_merchants',
           row_number() OVER (ORDER BY total_transactions DESC, merchant),
           $markdown_cells
    FROM ($popular_merchants_primary_city)
    UNION ALL
    SELECT 'question_4_category_correlation',
           row_number() OVER (ORDER BY city_id, category_count DESC, category),
           $markdown_cells
    FROM ($top_categories_by_city)
    UNION ALL
    SELECT 'question_5_cities',
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC, city_id),
           $markdown_cells
    FROM ($top_cities_by_revenue)
    UNION ALL
    SELECT 'question_5_categories',
           row_number() OVER (ORDER BY round(total_revenue, 2) DESC, category),
           $markdown_cells
    FROM ($top_categories_by_revenue)
    UNION ALL
    SELECT 'question_5_monthly_patterns',
           row_number() OVER (ORDER BY month_num),
           $markdown_cells
    FROM ($monthly_revenue_profile)
    UNION ALL
    SELECT 'question_5_hourly_patterns',
           row_number() OVER (ORDER BY hour),
           $markdown_cells
    FROM ($hourly_revenue_profile)
    UNION ALL
    SELECT 'question_5_installment_analysis',
           row_number() OVER (ORDER BY installments NULLS FIRST),
           $markdown_cells
    FROM ($installment_margin)
), lines AS (
    SELECT output_name, 1 AS line_no, titles AS cells FROM result_rows WHERE place = 1
    UNION ALL
    SELECT output_name, 2, ['---' FOR title IN titles] FROM result_rows WHERE place = 1
    UNION ALL
    SELECT output_name, place + 2, cells
    FROM result_rows JOIN outputs USING (output_name) WHERE place <= shown
)
SELECT output_name, coalesce(line_no, 1)::INT AS line_no,
       coalesce('| ' || array_to_string(cells, ' | ') || ' |', '_No data available._') AS line
FROM outputs LEFT JOIN lines USING (output_name)
