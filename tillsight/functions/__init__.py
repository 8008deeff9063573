"""Column expressions for money, wall-clock time and Markdown."""
