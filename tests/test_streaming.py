"""Tests for streaming jobs with out-of-order input across multiple runs and failures."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from tests.builders import (
    CSV_HEADER,
    CSV_LINE,
    MIXED_INBOX_ERRORS,
    append_table_files,
    at,
    make_delivery,
    create_mixed_inbox,
    make_record,
    upsert,
)
from tests.comparison import collect_rows, count_stored_rows
from vaxtally.sources.tables import read_table, stream_table, table_path
from vaxtally.streaming import jobs, reports
from vaxtally.streaming.ingest import rejected_table
from vaxtally.streaming.runner import result_table

FEEDS = ("vaccinations", "vaccination_revisions", "vaccination_files")


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends rows, runs a streaming job and returns its sorted result."""

    def append_and_run(job, **tables):
        data_dir = append_table_files(tmp_path / "data", **tables)
        return sorted(collect_rows(job(spark, data_dir, str(tmp_path))))

    return append_and_run


def test_booster_share_includes_earlier_records_once_region_has_two_suppliers(feed):
    first = make_record(1, previous_infection=1, additional_booster_dose=1)
    second = make_record(2, previous_infection=1, supplier="B")
    assert feed(jobs.stream_booster_share, vaccinations=[first]) == []
    assert feed(jobs.stream_booster_share, vaccinations=[second]) == [
        ("Lombardia", 50, ["A", "B"])
    ]


def test_late_record_merges_sessions_across_month_boundary(feed):
    start, midpoint, end = [
        at("2021-06-30T23:45") + timedelta(minutes=30 * n) for n in range(3)
    ]
    initial_records = [
        make_record(1, reported_at=start),
        make_record(2, reported_at=end),
    ]
    assert len(feed(jobs.stream_upload_sessions, vaccinations=initial_records)) == 2
    assert (
        len(
            feed(
                jobs.stream_upload_sessions, vaccinations=[make_record(3, site_id=None)]
            )
        )
        == 2
    )
    [session] = feed(
        jobs.stream_upload_sessions, vaccinations=[make_record(4, reported_at=midpoint)]
    )
    assert session[1:4] == (start, end, 3)


@pytest.mark.parametrize("name", ["daily_totals", "upload_sessions"])
def test_small_batch_spanning_all_months_writes_only_changed_rows(tmp_path, feed, name):
    def make_monthly_records(first_id: int, site: int) -> list[dict]:
        timestamps = enumerate(
            [at(f"2021-{month:02d}-15") for month in range(1, 13)], first_id
        )
        return [
            make_record(
                record_id, site_id=site, reported_at=ts, administration_date=ts.date()
            )
            for record_id, ts in timestamps
        ]

    job = getattr(jobs, f"stream_{name}")
    result_dir = tmp_path / f"live_{name}/result"
    initial_records = [
        row for site in range(50) for row in make_monthly_records(100 * site, site)
    ]
    assert (
        len(feed(job, vaccinations=initial_records, sites=[]))
        == count_stored_rows(result_dir)
        == 600
    )
    assert len(feed(job, vaccinations=make_monthly_records(9000, site=7))) == 600
    assert count_stored_rows(result_dir) == 612


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    """Write each edge-case table partitioned by one column and return the data directory."""
    data_dir = str(tmp_path_factory.mktemp("partitioned"))
    partition_specs = zip(
        (*FEEDS, "sites"),
        ("istat_regional_code", "change_type", "file_name", "site_id"),
    )
    for name, column in partition_specs:
        df = read_table(spark, awkward_dir, name)
        df.write.parquet(table_path(data_dir, name), partitionBy=column)
    return data_dir


def test_each_inbox_entry_is_loaded_or_rejected_exactly_once(spark, tmp_path):
    inbox = create_mixed_inbox(tmp_path / "in box")
    jobs.stream_csv_ingest(spark, inbox, str(tmp_path), files_per_batch=5)
    (tmp_path / "in box/zero.csv").touch()

    assert jobs.stream_csv_ingest(spark, inbox, str(tmp_path)).first().records == 4

    rejected_rows = (
        rejected_table(spark, str(tmp_path / "live_deliveries")).read().collect()
    )
    rejections = sorted((Path(row.file_name).name, row.reason) for row in rejected_rows)
    assert rejections == [*MIXED_INBOX_ERRORS, ("zero.csv", "no_header")]


def test_batch_cleans_up_temporary_tables(tmp_path, feed, monkeypatch):
    monkeypatch.setattr(
        "vaxtally.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    feed(jobs.stream_csv_ingest, vaccination_files=[make_delivery(1, CSV_HEADER)])
    assert not list((tmp_path / "shared").iterdir())


def test_matches_revision_that_arrives_before_its_record(feed):
    record = make_record(1, reported_at=at("2021-06-28T23:00"))
    window_end = record["reported_at"] + timedelta(hours=168)
    revisions = [
        upsert(1, 1, window_end),
        upsert(2, 1, window_end + timedelta(microseconds=1)),
    ]
    expected = (1, 1, "upsert", 604_800, 10, 10)
    job = jobs.stream_quick_revisions
    assert feed(job, vaccinations=[], vaccination_revisions=revisions) == []
    assert feed(job, vaccinations=[record]) == [expected]
    assert feed(job, vaccinations=[record], vaccination_revisions=revisions) == [
        expected
    ]


def test_matches_revisions_with_min_and_max_sentinel_dates(feed):
    timestamps = dict(enumerate([at("0001-01-01"), at("9999-12-31")]))
    tables = {
        "vaccinations": [
            make_record(i, reported_at=ts) for i, ts in timestamps.items()
        ],
        "vaccination_revisions": [upsert(i, i, ts) for i, ts in timestamps.items()],
    }
    for _ in range(2):
        assert len(feed(jobs.stream_quick_revisions, **tables)) == 2


def test_csv_ingest_skips_duplicate_file_and_rejects_invalid_header(
    spark, tmp_path, feed
):
    content = "\n".join([CSV_HEADER, CSV_LINE, CSV_LINE])
    loaded = feed(jobs.stream_csv_ingest, vaccination_files=[make_delivery(5, content)])
    next_batch = [
        make_delivery(1, content),
        make_delivery(2, content.replace("supplier", "maker")),
    ]

    assert feed(jobs.stream_csv_ingest, vaccination_files=next_batch) == loaded

    assert loaded[0][2:] == (2, 20)
    rejected_df = rejected_table(spark, str(tmp_path / "live_deliveries")).read()
    assert collect_rows(rejected_df) == [
        (2, "2.csv", ["supplier"], [], "faulty_header")
    ]


def test_csv_ingest_loads_new_files_regardless_of_modification_time(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name, num_lines, expected in [
        ("a.csv", 1, 1),
        ("again.csv", 1, 1),
        ("old.csv", 2, 3),
    ]:
        (inbox / name).write_text("\n".join([CSV_HEADER] + [CSV_LINE] * num_lines))
        if name == "old.csv":
            os.utime(inbox / name, (1, 1))
        assert (
            jobs.stream_csv_ingest(spark, str(inbox), str(tmp_path)).first().records
            == expected
        )


def test_result_is_committed_after_each_micro_batch(spark, tmp_path):
    for record_id in range(3):
        data_dir = append_table_files(
            tmp_path / "data", vaccinations=[make_record(record_id)]
        )
    jobs.stream_supplier_profile(spark, data_dir, str(tmp_path), files_per_batch=1)
    assert result_table(spark, str(tmp_path / "live_supplier_profile")).version == 3


def test_running_stream_picks_up_new_files(spark, tmp_path):
    data_dir = append_table_files(tmp_path / "data", vaccinations=[])
    output_dir = str(tmp_path / "live")
    query = reports.zone_averages(
        stream_table(spark, data_dir, "vaccinations"), output_dir, "1 second"
    )
    try:
        query.processAllAvailable()
        append_table_files(
            tmp_path / "data", vaccinations=[make_record(1, additional_booster_dose=2)]
        )
        deadline = time.monotonic() + 60
        while (
            result_table(spark, output_dir).version < 2 and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(result_table(spark, output_dir).read()) == [
        ("North", 1, 4.0, 6.0)
    ]
