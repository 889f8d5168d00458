"""Test the physical plan properties that determine how the jobs scale to large inputs."""

import re

import pytest

from tests.builders import append_table_files, make_record
from tests.comparison import get_physical_plan
from vaxtally.models.jobs import missing_supplier_imputation
from vaxtally.quality import jobs as quality
from vaxtally.records.jobs import distinct_rows
from vaxtally.reports import jobs as reports
from vaxtally.sketches import jobs as sketches
from vaxtally.sources.deliveries import load_deliveries
from vaxtally.sources.jobs import csv_load
from vaxtally.streaming.ingest import read_new_records
from vaxtally.trends import jobs as trends

# Jobs that scan the records once and pre-aggregate them before any shuffle, mapped to the
# maximum number of shuffles allowed in each plan.
AGGREGATING_JOBS = {
    reports.zone_avg_males: 1,
    reports.booster_share: 4,
    reports.supplier_profile: 3,
    reports.zone_averages_sweep: 2,
    reports.top_dates_by_doses: 2,
    reports.site_profile: 2,
    reports.dose_cube: 2,
    reports.age_band_crosstab: 2,
    quality.column_profile: 2,
    quality.region_key_audit: 1,
    quality.site_reporting_gaps: 2,
    quality.site_day_outliers: 2,
    quality.late_report_nowcast: 2,
    trends.daily_moving_average: 2,
    trends.supplier_share_by_month: 2,
    trends.leading_supplier_spells: 3,
    trends.second_dose_wait: 2,
    sketches.approx_site_reach: 2,
    sketches.approx_busiest_sites: 1,
}


@pytest.fixture
def plan_of(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return lambda job: get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize("job, shuffles", AGGREGATING_JOBS.items())
def test_records_are_scanned_once_and_aggregated_before_any_shuffle(
    plan_of, job, shuffles
):
    plan = plan_of(job)
    above_scan, _ = plan.split("vaccinations.parquet")
    assert "Aggregate" in above_scan.rsplit(" Exchange ", 1)[1]
    assert plan.count(" Exchange ") <= shuffles
    assert not re.search(
        "Python|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    pushed_filters, read_schema = (
        plan_of(reports.zone_avg_males).split("PushedFilters")[1].split("ReadSchema")
    )
    assert (
        "In(age_range" in pushed_filters
        and "GreaterThan(additional_booster_dose,1)" in pushed_filters
    )
    assert set(re.findall(r"(\w+):\w", read_schema)) == {
        "age_range",
        "males",
        "additional_booster_dose",
        "region_name",
    }


def test_top_k_avoids_global_sort(plan_of):
    plan = plan_of(reports.top_first_dose)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_top_k_per_site_applies_group_limit_before_shuffle(plan_of):
    before_shuffle = plan_of(reports.peak_dose_pairs_by_site).rsplit(" Exchange ", 1)[1]
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_deduplication_avoids_map_side_aggregation(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path, vaccinations=[make_record(1), make_record(1), make_record(2)]
    )
    before_shuffle = get_physical_plan(distinct_rows(spark, data_dir)).rsplit(
        " Exchange ", 1
    )[1]
    assert "Aggregate" not in before_shuffle


def test_stored_deliveries_are_parsed_without_shuffles_joins_or_python_udfs(plan_of):
    assert not re.search("Exchange|Python|Join", plan_of(csv_load))


def test_age_month_lookup_is_broadcast_when_site_lookups_exceed_threshold(
    plan_of, monkeypatch
):
    monkeypatch.setattr("vaxtally.operators.joins.BROADCAST_ROWS", 1000)
    joins = re.findall(
        r"(\w+Join) \[coalesce\((\w+)", plan_of(missing_supplier_imputation)
    )
    assert ("SortMergeJoin", "site_id") in joins
    assert ("BroadcastHashJoin", "age_range") in joins


def test_skipping_a_few_duplicate_files_does_not_shuffle_content(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    source = load_deliveries(spark, sample_dir)
    accepted_ids = source.files.select("file_id")
    new_ids = spark.range(3, 1_000_000).toDF("file_id")
    plan = get_physical_plan(read_new_records(source, accepted_ids, new_ids))
    assert "BroadcastHashJoin" in plan and " Exchange " not in plan
