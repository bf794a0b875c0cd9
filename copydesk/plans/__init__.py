"""Batch jobs that orchestrate operators, table writes and data quality checks."""
