"""Ad hoc SQL queries over the records."""

from pyspark.sql import DataFrame


def run_sql(df: DataFrame, statement: str, name: str = "dataset") -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run a SQL statement."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(statement)
