"""Market, merchant, customer and payment analytics on cleaned sales data."""
