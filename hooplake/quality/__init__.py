"""Data quality checks and audits for the feeds, the lake and the models."""
