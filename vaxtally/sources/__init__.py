"""Data sources: tables in a data folder, bulk CSV extracts, delivered CSV files and SQL queries."""
