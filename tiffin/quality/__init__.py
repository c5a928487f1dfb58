"""Data quality checks of raw feeds against warehouse constraints. Each reports all violations, not just the first."""
