"""Column expressions shared by the ingestion jobs, models and reports."""
