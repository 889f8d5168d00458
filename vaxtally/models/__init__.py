"""Statistical models of sites and records.

Each model first aggregates the records and is then fitted on the full set of aggregates in Spark.
Only the model parameters are collected to the driver.
"""
