-- A condition: no required column is null.
merchant_id IS NOT NULL AND purchase_amount IS NOT NULL AND purchase_date IS NOT NULL
AND city_id IS NOT NULL AND state_id IS NOT NULL
