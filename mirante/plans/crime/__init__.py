"""Crime statistics: the five crime tables, their data quality checks, and the dashboard metrics."""
