"""Incremental batch loads for the sales, ranking and merchant tables."""
