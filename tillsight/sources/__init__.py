"""Dataset definitions and the readers that load them from Parquet and CSV."""
