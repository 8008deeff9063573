"""The end-to-end batch job, with its ten result tables, report and recovery drills."""
