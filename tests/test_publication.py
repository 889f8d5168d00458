"""Test the published output of report jobs, including failure recovery and idempotency."""

import gzip
import logging
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tests.builders import CSV_HEADER, append_table_files, make_record
from tests.comparison import assert_tables_equal, read_collections, collect_rows
from tests.worked_example import DOCUMENT_COUNTS, SAMPLE_RECORDS_CSV
from vaxtally.plans import jobs
from vaxtally.plans.publication import publish_all_reports
from vaxtally.plans.recovery import SimulatedFailure, FaultInjectingStore
from vaxtally.sinks.documents import JsonLinesStore
from vaxtally.sinks.jobs import record_documents_export, site_totals_export
from vaxtally.sources import deliveries
from vaxtally.sources.tables import ColumnError

SINGLE_JOBS = {
    jobs.zone_averages_job: "region_name",
    jobs.peak_doses_job: "second_dose",
    jobs.booster_share_job: "previous_infection",
    jobs.supplier_profile_job: "istat_regional_code",
}


@pytest.fixture(scope="module")
def undisturbed(example, tmp_path_factory) -> dict[str, list[dict]]:
    output_dir = tmp_path_factory.mktemp("undisturbed")
    publish_all_reports(example, JsonLinesStore(str(output_dir)))
    return read_collections(output_dir)


def test_full_run_populates_six_collections(undisturbed):
    assert {
        name: len(documents) for name, documents in undisturbed.items()
    } == DOCUMENT_COUNTS
    assert {"geo_region": "North", "avg_males": 14.0} in undisturbed["zone_averages"]
    assert {"geo_region": "Islands", "avg_females": None} in undisturbed[
        "zone_averages"
    ]
    assert undisturbed["booster_share"][0]["suppliers"] == ["A", "B"]


def test_individual_jobs_are_idempotent_and_match_full_run(
    spark, example_csv, tmp_path, undisturbed
):
    for infer_types in (False, True):
        for job in SINGLE_JOBS:
            job(spark, example_csv, str(tmp_path), infer_types)
        assert read_collections(tmp_path) == undisturbed


def test_jobs_return_documents_in_report_order(spark, example_csv):
    def collect_column(job, index: int) -> list:
        return [row[index] for row in collect_rows(job(spark, example_csv))]

    assert collect_column(jobs.booster_share_job, 0) == [
        "Lombardia",
        "Sicilia",
        "Lazio",
    ]
    assert collect_column(jobs.supplier_profile_job, 0) == ["B", "A", "C"]
    assert collect_column(jobs.peak_doses_job, 1) == [50, 40, 50, 40, 45]


@pytest.mark.parametrize("job, needed", SINGLE_JOBS.items())
def test_job_raises_on_missing_required_column(spark, tmp_path, job, needed):
    (tmp_path / "in.csv").write_text(CSV_HEADER.replace(needed, "other"))
    with pytest.raises(ColumnError, match=f"{needed} is missing"):
        job(spark, str(tmp_path / "in.csv"))


def test_job_does_not_require_unused_columns(spark, example_csv, tmp_path):
    (tmp_path / "in.csv").write_text(SAMPLE_RECORDS_CSV.replace("second_dose", "other"))
    assert_tables_equal(
        *[jobs.zone_averages_job(spark, path) for path in (str(tmp_path), example_csv)]
    )


def test_schema_inference_preserves_bigint_and_fractional_counts(spark, tmp_path):
    lines = [
        ",A,LOM,30-39,1.5,2,0,0,0,0,3,",
        "2021-06-01,A,LOM,90+,1,1,3000000000,1,0,0,3,",
    ]
    (tmp_path / "in.csv").write_text("\n".join([CSV_HEADER, *lines]))

    jobs.publish_reports(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out"), True
    ).collect()

    published = read_collections(tmp_path / "out")
    assert published["supplier_profile"][0]["total_males"] == 1.5
    assert published["top_dose_pairs"][0]["first_dose"] == 3000000000


@pytest.mark.parametrize("writes", range(7))
def test_rerun_recovers_from_failure_at_any_write(
    example, tmp_path, undisturbed, caplog, writes
):
    for name in DOCUMENT_COUNTS:
        (tmp_path / name).mkdir()
        (tmp_path / name / "stale.json").write_text("{}")
    store = JsonLinesStore(str(tmp_path))

    with pytest.raises(SimulatedFailure), caplog.at_level(logging.ERROR):
        publish_all_reports(example, FaultInjectingStore(store, writes))
    assert "The report run failed" in caplog.text
    assert read_collections(tmp_path) != undisturbed

    publish_all_reports(example, store)
    assert read_collections(tmp_path) == undisturbed


def test_publishes_valid_deliveries_and_rejects_invalid_headers(
    spark, tmp_path, undisturbed
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "target"
    input_dir.mkdir()
    header, *lines = SAMPLE_RECORDS_CSV.splitlines()
    reversed_column_lines = [
        ",".join(reversed(line.split(","))) for line in [header, *lines[9:]]
    ]
    (input_dir / "usual.csv").write_text("\n".join([header, *lines[:9]]))
    (input_dir / "backwards.csv").write_text("\r\n".join(reversed_column_lines))
    (input_dir / "faulty.csv").write_text(
        SAMPLE_RECORDS_CSV.replace("females", "males")
    )

    jobs.all_reports_job(spark, str(input_dir), str(output_dir))

    published = read_collections(output_dir)
    [rejected] = published.pop("rejected_files")
    assert published == undisturbed
    assert Path(rejected["file_name"]).name == "faulty.csv"
    assert (rejected["missing_columns"], rejected["repeated_columns"]) == (
        ["females"],
        ["males"],
    )


def test_empty_input_truncates_collections(spark, example_csv, tmp_path):
    (tmp_path / "header.csv").write_text(CSV_HEADER)
    jobs.publish_reports(spark, example_csv, str(tmp_path / "target"))
    counts_df = jobs.publish_reports(
        spark, str(tmp_path / "header.csv"), str(tmp_path / "target")
    )
    assert dict(collect_rows(counts_df)) == dict.fromkeys(DOCUMENT_COUNTS, 0)


def test_read_and_write_errors_propagate_to_caller(spark, example_csv, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        jobs.supplier_profile_job(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        jobs.supplier_profile_job(spark, example_csv, str(tmp_path / "file"))


@pytest.mark.parametrize(
    "job", [*SINGLE_JOBS, record_documents_export, site_totals_export]
)
def test_corrupt_input_file_leaves_published_documents_unchanged(spark, tmp_path, job):
    booster_fields = {"previous_infection": 1, "additional_booster_dose": 2}
    rows = [
        make_record(1, age_range="90+"),
        make_record(2, supplier="B", **booster_fields),
    ]
    data_dir = append_table_files(tmp_path / "data", vaccinations=rows)
    output_dir = tmp_path / "target"
    job(spark, data_dir, str(output_dir))
    published = read_collections(output_dir)

    # This file is intentionally corrupt.
    (tmp_path / "data/vaccinations.parquet/z.parquet").write_text("not Parquet")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        job(spark, data_dir, str(output_dir))

    assert read_collections(output_dir) == published and all(published.values())


def test_compressed_delivery_is_parsed_once(spark, tmp_path, undisturbed, monkeypatch):
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(SAMPLE_RECORDS_CSV.encode()))
    row_counter = spark.sparkContext.accumulator(0)
    original_parse = deliveries.delivered_records

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def parse_spy(files):
        records = original_parse(files)
        return records.mapInArrow(count_rows, records.schema)

    monkeypatch.setattr(deliveries, "delivered_records", parse_spy)
    jobs.all_reports_job(spark, str(tmp_path / "b.csv.gz"), str(tmp_path / "target"))

    assert read_collections(tmp_path / "target") == {
        **undisturbed,
        "rejected_files": [],
    }
    assert row_counter.value == 17
