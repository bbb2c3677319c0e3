"""Data quality checks on the raw lake, and reconciliations that show how quality issues affect the reports."""
