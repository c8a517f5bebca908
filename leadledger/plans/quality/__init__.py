"""Data quality checks: report assumptions, table integrity and report reconciliation."""
