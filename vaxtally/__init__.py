"""Spark jobs for vaccination campaign reporting, record management and monitoring.

Modules provide DataFrame transformations. Each package's ``jobs`` module applies them to a data
directory: every job takes ``(spark, data_dir)`` and returns a DataFrame.
"""

__version__ = "0.1.0"
