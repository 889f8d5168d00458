"""Ingestion jobs. ``source`` is a data folder, a CSV file or a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from vaxtally.schema import RECORD_COLUMNS
from vaxtally.sinks.tables import write_with_quarantine
from vaxtally.sources import deliveries, inspection
from vaxtally.sources.bulk import read_csv_extract
from vaxtally.sources.tables import has_table, read_records
from vaxtally.sources.views import run_sql
from vaxtally.workspace import output_path

SUPPLIER_AGE_REACH_SQL = """
    SELECT supplier, age_range,
           count(*) AS records,
           count(DISTINCT region) AS regions,
           count(*) FILTER (WHERE additional_booster_dose > 0) AS boosted_records
    FROM dataset
    WHERE first_dose > 0 OR second_dose > 0
    GROUP BY supplier, age_range
    HAVING regions > 1
"""


def csv_load(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Read delivered CSV files into typed records, regardless of column order.

    Files with a missing or duplicate column are skipped and listed in ``target/rejected_files``.
    """
    files = deliveries.load_deliveries(spark, source)
    deliveries.report_rejected_files(
        files, output_path(spark, target, "rejected_files")
    )
    return deliveries.delivered_records(files)


def csv_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate and load delivered CSV files into ``target/lines``, returning quarantined lines."""
    key_columns = ["file_id", "line_number"]
    return write_with_quarantine(
        deliveries.validate_lines(deliveries.load_deliveries(spark, source)),
        output_path(spark, target, "lines"),
        is_sound=isnull("reason"),
        sound_columns=[*key_columns, *RECORD_COLUMNS],
        quarantine_columns=[*key_columns, "raw_line", "reason", "bad_columns"],
    ).quarantined


def csv_header_check(spark: SparkSession, source: str) -> DataFrame:
    """Check each delivered file's header against the record columns, and detect duplicate files."""
    return inspection.header_report(deliveries.load_deliveries(spark, source))


def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of each delivered file from all its values, to detect schema drift."""
    return inspection.inferred_types(deliveries.load_deliveries(spark, source))


def sql_over_records(
    spark: SparkSession, source: str, statement: str = SUPPLIER_AGE_REACH_SQL
) -> DataFrame:
    """Run an ad hoc SQL statement against the records, registered as the view ``dataset``.

    If ``source`` is a CSV extract, ``dataset`` has all its columns, with inferred types.
    """
    if has_table(spark, source, "vaccinations"):
        return run_sql(read_records(spark, source), statement)
    return run_sql(
        read_csv_extract(spark, source, columns=None, infer_types=True), statement
    )
