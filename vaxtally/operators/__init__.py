"""Generic DataFrame operators with no vaccination-specific logic.

They cover cases where the straightforward Spark version would process a skewed key, or a whole
table, in a single task.
"""
