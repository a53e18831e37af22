"""Data quality checks. Findings are returned as rows and never fail a job or modify data."""
