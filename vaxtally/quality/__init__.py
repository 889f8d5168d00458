"""Data quality checks for records, region labels and site reporting."""
