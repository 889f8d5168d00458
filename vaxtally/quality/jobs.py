"""Data quality jobs. Output tables are written to ``target``, or a scratch directory by default."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from vaxtally.quality import delays, profile, regions, sites, validation
from vaxtally.sinks.tables import write_table, write_with_quarantine
from vaxtally.sources.tables import read_records, read_table
from vaxtally.workspace import output_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, range and mode of each record column."""
    return profile.column_profile(read_records(spark, data_dir))


def record_validation(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid records, quarantine invalid ones and return their rule violations."""
    records = read_records(spark, data_dir)
    result = write_with_quarantine(
        validation.validate_records(
            records, read_table(spark, data_dir, "region_register")
        ),
        output_path(spark, target, "validated_records"),
        is_sound=size("problems") == 0,
        sound_columns=records.columns,
        quarantine_columns=[*records.columns, "problems"],
    )
    return result.quarantined.select("record_id", "site_id", "problems")


def region_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the three region columns for mismatches and spellings that map to the default zone."""
    register = read_table(spark, data_dir, "region_register")
    return regions.audit_region_keys(read_records(spark, data_dir), register)


def region_name_repair(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fuzzy-match region names against the register and write the records with canonical names."""
    records = read_records(spark, data_dir)
    matches = write_table(
        regions.match_names(records, read_table(spark, data_dir, "region_register")),
        output_path(spark, target, "name_matches"),
    )
    repaired = regions.repair_names(records, matches)
    write_table(repaired, output_path(spark, target, "repaired_records"))
    return matches


def site_register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unregistered and non-reporting sites, and records outside a site's dates or region."""
    register = read_table(spark, data_dir, "sites")
    return sites.reconcile_with_register(read_records(spark, data_dir), register)


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of two weeks or more in which an active site has no records."""
    return sites.find_reporting_gaps(read_records(spark, data_dir))


def site_day_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in each site's daily totals, such as spikes from entering a backlog."""
    return sites.find_daily_outliers(read_records(spark, data_dir))


def mixed_supplier_day_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records for days on which a site used multiple suppliers, to check for mix-ups."""
    return sites.mixed_supplier_day_records(read_records(spark, data_dir)).select(
        "record_id",
        "site_id",
        "administration_date",
        "supplier",
        "age_range",
        "males",
        "females",
    )


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact reporting delay percentiles per region and month."""
    return delays.delay_percentiles(read_records(spark, data_dir))


def late_report_nowcast(
    spark: SparkSession, data_dir: str, today: date = date(2021, 12, 31)
) -> DataFrame:
    """Estimate final regional totals for the last four weeks from records reported by ``today``."""
    return delays.nowcast(read_records(spark, data_dir), today)
