-- The rows, sales and money in each folder that the batch job writes.
SELECT folder AS output_name, count(*) AS row_count, NULL::BIGINT AS sales_count,
       NULL::DOUBLE AS amount_total
FROM ($quarantine_rejected_rows) GROUP BY folder
UNION ALL
SELECT 'question_1', count(*), sum(no_of_sales)::BIGINT, sum(purchase_total)
FROM ($top_merchants_by_month_city)
UNION ALL
SELECT 'question_2', count(*), NULL, sum(average_amount)
FROM ($avg_sale_by_merchant_state)
UNION ALL
SELECT 'question_3', count(*), NULL, NULL
FROM ($peak_hours_by_category)
UNION ALL
SELECT 'question_4_popular_merchants', count(*), sum(total_transactions)::BIGINT, NULL
FROM ($popular_merchants_primary_city)
UNION ALL
SELECT 'question_4_category_correlation', count(*), sum(category_count)::BIGINT, NULL
FROM ($top_categories_by_city)
UNION ALL
SELECT 'question_5_cities', count(*), sum(total_transactions)::BIGINT, sum(total_revenue)
FROM ($top_cities_by_revenue)
UNION ALL
SELECT 'question_5_categories', count(*), sum(total_transactions)::BIGINT, sum(total_revenue)
FROM ($top_categories_by_revenue)
UNION ALL
SELECT 'question_5_monthly_patterns', count(*), sum(total_transactions)::BIGINT, sum(total_revenue)
FROM ($monthly_revenue_profile)
UNION ALL
SELECT 'question_5_hourly_patterns', count(*), sum(total_transactions)::BIGINT, sum(total_revenue)
FROM ($hourly_revenue_profile)
UNION ALL
SELECT 'question_5_installment_analysis', count(*), sum(total_transactions)::BIGINT,
       sum(total_revenue)
FROM ($installment_margin)
