"""Drill-down extracts that expose the reports' intermediate results to analysts."""
