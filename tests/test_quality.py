"""Test the output of the data quality jobs and the boundary conditions of their rules."""

from datetime import date, timedelta

import pytest

from tests.builders import append_table_files, at, make_dataframe, make_record
from tests.comparison import assert_tables_equal, collect_rows
from vaxtally.quality import jobs, sites, validation
from vaxtally.sources.tables import read_records

REGION_REGISTRY = [
    {"region": "LOM", "istat_regional_code": 3, "region_name": "Lombardia"},
    {"region": "XVB", "istat_regional_code": 21, "region_name": "Brünztal"},
]


def make_record_on_day(day_offset: int, **overrides) -> dict:
    return make_record(
        day_offset,
        administration_date=date(2021, 1, 1) + timedelta(day_offset),
        **overrides,
    )


@pytest.mark.parametrize(
    "changes, problems",
    [
        ({"supplier": "", "site_id": None, "reported_at": at("2021-06-01")}, []),
        ({"males": None, "region_name": None}, ["missing_value"]),
        ({"males": -1, "first_dose": 2**31 - 1}, ["negative_count", "unbalanced"]),
        (
            {"age_range": "20-29 ", "istat_regional_code": 21},
            ["unknown_age", "unknown_region"],
        ),
        ({"reported_at": at("2021-05-31T23:59:59")}, ["reported_early"]),
    ],
)
def test_validation_reports_all_rule_violations(spark, changes, problems):
    registry_df = make_dataframe(spark, REGION_REGISTRY, "region_register")
    [validated] = validation.validate_records(
        make_dataframe(spark, [make_record(1, **changes)]), registry_df
    ).collect()
    assert validated.problems == problems


def test_validation_writes_each_full_record_to_one_outcome_partition(
    spark, sample_dir, tmp_path
):
    violations_df = jobs.record_validation(spark, sample_dir, str(tmp_path))
    valid_df, quarantined_df = [
        spark.read.parquet(f"{tmp_path}/validated_records/outcome={outcome}")
        for outcome in ("sound", "quarantined")
    ]
    records = read_records(spark, sample_dir).distinct()
    assert_tables_equal(quarantined_df.select(violations_df.columns), violations_df)
    assert_tables_equal(valid_df.unionByName(quarantined_df).drop("problems"), records)


def test_repair_writes_all_rows_and_changes_only_matched_names(spark, tmp_path):
    # These misspellings are synthetic test data.
    repairs = {
        "REGIONE Lobmardia!": "Lombardia",
        "Brünztal": "Brünztal",
        "Lomb": "Lomb",
        "": "",
        None: None,
    }
    rows = [
        make_record(record_id, region_name=name)
        for record_id, name in enumerate(repairs)
    ] * 2
    data_dir = append_table_files(
        tmp_path / "data", vaccinations=rows, region_register=REGION_REGISTRY
    )

    jobs.region_name_repair(spark, data_dir, str(tmp_path))

    expected = [{**row, "region_name": repairs[row["region_name"]]} for row in rows]
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/repaired_records"),
        make_dataframe(spark, expected),
    )


def test_reporting_gap_requires_fourteen_inactive_days(spark):
    gaps_df = sites.find_reporting_gaps(
        make_dataframe(
            spark,
            [make_record_on_day(0), make_record_on_day(14), make_record_on_day(29)],
        )
    )
    assert collect_rows(gaps_df) == [(1, date(2021, 1, 16), date(2021, 1, 29), 14)]


def test_outlier_threshold_of_ten_deviations_is_exclusive(spark):
    totals = [9, 9, 9, 10, 10, 10, 10, 11, 11, 20, 21]
    rows = [
        make_record_on_day(day_offset, males=total, females=0)
        for day_offset, total in enumerate(totals)
    ]
    assert collect_rows(sites.find_daily_outliers(make_dataframe(spark, rows))) == [
        (1, date(2021, 1, 11), 21, 10, 1)
    ]
