"""Data quality checks for missing inputs and for data that silently distorts a plan."""
