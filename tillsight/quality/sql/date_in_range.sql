-- A condition: the purchase time is believable.
year(purchase_date) BETWEEN 2000 AND 2029
