"""Read-only data quality audits."""
