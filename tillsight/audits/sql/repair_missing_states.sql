-- The would-be sales that have no copy with a state, with the most frequent state of their city.
WITH sales AS ($clean_sales), stateless AS (
    SELECT $business_key FROM historical_transactions
    WHERE state_id IS NULL AND merchant_id IS NOT NULL AND authorized_flag = 'Y'
      AND ($date_in_range) AND ($amount_in_range)
    EXCEPT
    SELECT $business_key FROM sales
), cities AS (
    SELECT city_id, first(state_id ORDER BY sold DESC, state_id) AS state_id,
           max(sold) / sum(sold) AS confidence
    FROM (SELECT city_id, state_id, count(*) AS sold FROM sales GROUP BY ALL)
    GROUP BY city_id
)
SELECT stateless.*, state_id, confidence FROM stateless JOIN cities USING (city_id)
