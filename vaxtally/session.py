"""SparkSession helpers. The library also works with any caller-provided session."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def open_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master, resources and shared directory."""
    options = {**_SPARK_CONF, **(settings or {})}
    return SparkSession.builder.appName("vaxtally").config(map=options).getOrCreate()


def with_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Return a clone of the session with the given config overrides."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another session in the same Spark application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
