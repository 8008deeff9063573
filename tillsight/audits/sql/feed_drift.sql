-- The population stability index of five attributes, from the history's sales to the feed's.
WITH sales AS (
    (SELECT *, false AS is_new FROM historical_transactions $only_sales)
    UNION ALL BY NAME
    (SELECT *, true AS is_new FROM transaction_feed $only_sales)
), entries AS (
    SELECT is_new,
           unnest(['category', 'state_id', 'installments', 'hour', 'amount_digits']) AS attribute,
           unnest([coalesce(category, 'Unknown category'), state_id::VARCHAR,
                   coalesce(installments::VARCHAR, 'null'), hour(purchase_date)::VARCHAR,
                   length(floor(purchase_amount)::BIGINT::VARCHAR)::VARCHAR]) AS value
    FROM sales
), counts AS (
    SELECT attribute, value, count(*) FILTER (NOT is_new) + 0.5::DOUBLE AS old_count,
           count(*) FILTER (is_new) + 0.5::DOUBLE AS new_count
    FROM entries GROUP BY ALL
), shares AS (
    SELECT *, old_count / sum(old_count) OVER (PARTITION BY attribute) AS old_share,
           new_count / sum(new_count) OVER (PARTITION BY attribute) AS new_share
    FROM counts
)
SELECT attribute, sum(old_count - 0.5)::BIGINT AS history_sales,
       sum(new_count - 0.5)::BIGINT AS feed_sales,
       if(least(history_sales, feed_sales) > 0,
          sum((new_share - old_share) * ln(new_share / old_share)), NULL) AS stability_index,
       if(stability_index IS NULL, NULL,
          first(value ORDER BY new_share - old_share DESC, value)) AS rising_value,
       if(stability_index IS NULL, NULL, max(new_share - old_share)) AS share_gained
FROM shares GROUP BY attribute
