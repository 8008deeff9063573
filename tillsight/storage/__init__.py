"""Storage layer: output directories, scratch tables and tables that are updated in place."""
