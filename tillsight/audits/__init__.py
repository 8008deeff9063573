"""Audits of the records that the data quality rules accept and reject."""
