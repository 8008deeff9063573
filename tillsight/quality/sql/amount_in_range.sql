-- A condition: the amount is believable.
NOT isnan(purchase_amount) AND purchase_amount > $min_amount AND purchase_amount <= $max_amount
