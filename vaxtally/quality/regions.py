"""Validate and repair region labels against the region register.

A misspelt name silently assigns a record to the default zone, so it needs to be found and fixed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    explode,
    isnull,
    levenshtein,
    regexp_replace,
    sequence,
    struct,
    when,
)

from vaxtally.functions.labels import normalize_letters, region_to_zone
from vaxtally.operators.filters import filter_not_null
from vaxtally.quality.validation import REGION_COLUMNS


def audit_region_keys(records: DataFrame, register: DataFrame) -> DataFrame:
    """Check each combination of the three region columns against the register and add its zone."""
    lookup = register.select(
        "region",
        col("istat_regional_code").alias("proper_code"),
        col("region_name").alias("proper_name"),
        region_to_zone().alias("register_zone"),
    )
    finding = (
        when(isnull("register_zone"), "unknown_region")
        .when(~equal_null("istat_regional_code", "proper_code"), "wrong_code")
        .when(~equal_null("region_name", "proper_name"), "wrong_name")
        .otherwise("ok")
    )
    return (
        records.groupBy(*REGION_COLUMNS)
        .agg(count("*").alias("records"))
        .withColumn("geo_region", region_to_zone())
        .join(lookup, "region", "left")
        .select(
            *REGION_COLUMNS,
            "records",
            "geo_region",
            "register_zone",
            finding.alias("finding")
        )
    )


def match_names(
    records: DataFrame, register: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Fuzzy-match each region name to the closest registered name within ``max_distance`` edits.

    Case, accents, punctuation and a leading "Regione" are ignored. Only distinct spellings are
    compared, using length as a blocking key to skip candidates that cannot match.
    """
    length = F.length("proper_letters")
    candidates = register.select(
        col("region_name").alias("matched_name"),
        _normalized_region_name().alias("proper_letters"),
    ).withColumn(
        "length", explode(sequence(length - max_distance, length + max_distance))
    )

    distance = levenshtein("letters", "proper_letters", max_distance)
    match = when(distance >= 0, struct(distance.alias("distance"), "matched_name"))
    return (
        filter_not_null(records, "region_name")
        .groupBy("region_name")
        .agg(count("*").alias("records"))
        .withColumn("letters", _normalized_region_name())
        .withColumn("length", F.length("letters"))
        .join(candidates, "length", "left")
        .groupBy("region_name", "records")
        .agg(F.min(match).alias("best"))
        .select("region_name", "records", "best.matched_name", "best.distance")
    )


def repair_names(records: DataFrame, matches: DataFrame) -> DataFrame:
    """Return all rows, correcting region names using the stored output of :func:`match_names`."""
    corrections = matches.where(col("matched_name") != col("region_name"))
    return (
        records.join(
            corrections.select("region_name", "matched_name"), "region_name", "left"
        )
        .withColumn("region_name", coalesce("matched_name", "region_name"))
        .select(*records.columns)
    )


def _normalized_region_name() -> Column:
    return regexp_replace(normalize_letters(col("region_name")), "^regione", "")
