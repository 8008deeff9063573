-- A condition: the row is a believable attempt to pay.
($is_complete) AND ($date_in_range) AND ($amount_in_range)
