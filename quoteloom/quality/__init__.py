"""Data quality checks and audits for feed messages and stored data."""
