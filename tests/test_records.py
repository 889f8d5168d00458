"""Tests for stored tables under revisions, repeated loads and write failures."""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    append_table_files,
    at,
    make_dataframe,
    make_record,
    upsert,
    make_delete_revision,
)
from tests.comparison import (
    assert_matches_sql,
    with_read_counter,
    get_physical_plan,
    collect_rows,
    count_stored_rows,
)
from vaxtally.definitions import load_sql_definition
from vaxtally.functions.dates import month_start
from vaxtally.records import archive, history, jobs, listing
from vaxtally.records.current import RecordTable
from vaxtally.records.supplier_totals import SupplierTotals, compare_totals
from vaxtally.records.versions import get_current_records
from vaxtally.sources.tables import read_records, read_revisions

JULY, AUGUST = at("2021-07-01"), at("2021-08-01")


@pytest.fixture
def revisions(spark):
    return lambda *rows: make_dataframe(spark, list(rows), "vaccination_revisions")


@pytest.fixture
def shuffled_batches(revisions):
    """Shuffle the edge-case revisions into three batches and repeat the first at the end."""
    rows = generate_edge_case_tables()["vaccination_revisions"]
    random.Random(1).shuffle(rows)
    return [revisions(*rows[start::3]) for start in (0, 1, 2, 0)]


def males_by_record(table: RecordTable) -> dict[int, int]:
    return dict(collect_rows(table.read().select("record_id", "males")))


def test_applying_revisions_is_order_independent(
    spark, awkward_dir, tmp_path, shuffled_batches
):
    RecordTable(spark, str(tmp_path)).apply_revisions(shuffled_batches[0])
    RecordTable(spark, str(tmp_path)).add_records(read_records(spark, awkward_dir))
    for batch in shuffled_batches[1:]:
        RecordTable(spark, str(tmp_path)).apply_revisions(batch)
    current = RecordTable(spark, str(tmp_path)).read()
    assert_matches_sql(
        current, load_sql_definition("records/current_records"), awkward_dir
    )


def test_only_newer_upsert_restores_deleted_record(spark, tmp_path, revisions):
    table = RecordTable(spark, str(tmp_path))
    table.add_records(make_dataframe(spark, [make_record(1), make_record(2)]))
    table.apply_revisions(
        revisions(
            make_delete_revision(5, 1, AUGUST), make_delete_revision(6, 2, AUGUST)
        )
    )
    table.apply_revisions(
        revisions(upsert(7, 1, JULY, males=8), upsert(8, 2, AUGUST, males=9))
    )
    assert males_by_record(table) == {2: 9}


def test_merge_skips_unaffected_partitions_and_is_idempotent(
    spark, tmp_path, revisions
):
    table = RecordTable(spark, str(tmp_path))
    table.add_records(
        make_dataframe(
            spark, [make_record(1), make_record(2, reported_at=at("2021-01-05"))]
        )
    )
    [january_partition] = [
        folder for folder in table.stored.folders() if "month=202101" in folder
    ]

    for _ in range(2):
        table.apply_revisions(revisions(upsert(1, 1, JULY, males=8)))

    assert january_partition in table.stored.folders()
    assert table.stored.version == 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, revisions, fail_commit):
    RecordTable(spark, str(tmp_path)).add_records(
        make_dataframe(spark, [make_record(1), make_record(2)])
    )
    changes = revisions(upsert(1, 1, JULY, males=8), make_delete_revision(2, 2, JULY))

    fail_commit(str(tmp_path))
    with pytest.raises(OSError):
        RecordTable(spark, str(tmp_path)).apply_revisions(changes)
    assert males_by_record(RecordTable(spark, str(tmp_path))) == {1: 4, 2: 4}

    RecordTable(spark, str(tmp_path)).apply_revisions(changes)
    assert males_by_record(RecordTable(spark, str(tmp_path))) == {1: 8}


def test_initial_load_writes_sorted_files_with_single_sort(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = [make_record(n, reported_at=AUGUST - timedelta(days=n)) for n in range(40)]

    RecordTable(spark, str(tmp_path)).add_records(make_dataframe(spark, rows * 2))

    assert plans[-1].count(" Sort ") == 1
    assert count_stored_rows(tmp_path) == 40
    for file in tmp_path.rglob("*.parquet"):
        days = pq.read_table(file)["changed_on"].to_pylist()
        assert days == sorted(days)
        assert {f"month={day:%Y%m}" for day in days} == {file.parent.name}


def test_table_handles_null_ids_conflicting_duplicates_and_empty_revisions(
    spark, tmp_path, revisions
):
    rows = [
        make_record(None),
        make_record(1),
        make_record(1, males=0),
        make_record(2, supplier=None, reported_at=None),
    ]
    table = RecordTable(spark, str(tmp_path))
    table.add_records(make_dataframe(spark, rows * 2))

    table.apply_revisions(revisions())
    table.apply_revisions(revisions(*[upsert(1, None, JULY, males=8)] * 2))

    stored = table.read().select("record_id", "males").orderBy("record_id", "males")
    assert collect_rows(stored) == [(None, 8), (1, 0), (1, 4), (2, 4)]


def test_incremental_totals_match_full_recompute_after_failed_commit(
    spark, awkward_dir, tmp_path, shuffled_batches, fail_commit
):
    records = read_records(spark, awkward_dir)
    totals = SupplierTotals(spark, str(tmp_path))
    totals.add_records(records)
    totals_before = totals.read()

    totals.refresh(records, shuffled_batches[0])
    fail_commit("/totals/")
    with pytest.raises(OSError):
        totals.refresh(records, shuffled_batches[1])
    totals = SupplierTotals(spark, str(tmp_path))
    for batch in shuffled_batches[2:]:
        totals.refresh(records, batch)

    reference_sql = load_sql_definition("records/supplier_totals_before_and_after")
    assert_matches_sql(
        compare_totals(totals_before, totals.read()), reference_sql, awkward_dir
    )
    assert totals.journal.read_last_batch().isEmpty()


def test_totals_refresh_applies_new_records_and_revisions_to_existing_target(
    spark, tmp_path
):
    tables = generate_edge_case_tables(seed=2)
    reference_sql = load_sql_definition("records/supplier_totals_before_and_after")
    for offset in (0, None, 1):
        if offset is not None:
            data_dir = append_table_files(
                tmp_path / "data", **{k: v[offset::2] for k, v in tables.items()}
            )
        result = jobs.supplier_totals_refresh(spark, data_dir, str(tmp_path))
        assert_matches_sql(result, reference_sql, data_dir)


def test_refresh_raises_on_negative_total(spark, tmp_path, revisions):
    totals = SupplierTotals(spark, str(tmp_path))
    totals.add_records(make_dataframe(spark, [make_record(1)]))
    totals.totals.replace(totals.read().limit(0))
    with pytest.raises(SparkRuntimeException, match="would be negative"):
        totals.apply_revisions(revisions(make_delete_revision(1, 1, JULY)))


def test_sparse_revisions_across_partitions_write_only_changed_rows(
    spark, sample_dir, tmp_path, revisions
):
    table = RecordTable(spark, str(tmp_path))
    table.add_records(read_records(spark, sample_dir))
    count_before = count_stored_rows(tmp_path)
    ids = [
        row.record_id for row in table.read().where("record_id % 1000 = 0").collect()
    ]

    table.apply_revisions(
        revisions(*[upsert(n, n, at("2024-01-01"), males=-77) for n in ids])
    )

    assert count_stored_rows(tmp_path) - count_before == len(ids) > 24
    assert table.read().count() == count_before
    assert table.read().where("males = -77 AND revision_id IS NOT NULL").count() == len(
        ids
    )


def test_record_history_matches_sql_with_skewed_keys(spark, awkward_dir):
    inputs = read_records(spark, awkward_dir), read_revisions(spark, awkward_dir)
    versions = history.record_history(*inputs, crowded_above=3)
    assert_matches_sql(
        versions, load_sql_definition("records/record_history"), awkward_dir
    )


def test_archive_adds_files_only_to_partitions_with_new_records(spark, tmp_path):
    path = tmp_path / "archive"
    days = [date(2021, 1, 5), date(2021, 2, 5), None, date(2021, 1, 6)]
    records = [
        make_record(record_id, administration_date=day)
        for record_id, day in enumerate(days)
    ]
    archive.load_into_archive(make_dataframe(spark, records[:3]), str(path), 1)
    files_before = set(path.rglob("*.parquet"))

    for load_id in (2, 3):
        archive.load_into_archive(
            make_dataframe(spark, records * 2), str(path), load_id
        )

    assert [
        file.parent.name for file in set(path.rglob("*.parquet")) ^ files_before
    ] == ["month_start=2021-01-01"]
    stored = archive.read_archive(spark, str(path)).select("record_id", "load_id")
    assert sorted(collect_rows(stored)) == [(0, 1), (1, 1), (2, 1), (3, 2)]


def test_archive_load_scans_input_only_twice(spark, tmp_path):
    for load_id, ids in enumerate([range(20), range(10, 30), range(10, 30)]):
        incoming, read_counter = with_read_counter(
            make_dataframe(spark, [make_record(n) for n in ids])
        )
        archive.load_into_archive(incoming, str(tmp_path / "archive"), load_id)
        assert read_counter.value == 2 * len(ids)
    assert count_stored_rows(tmp_path) == 30


def test_archive_load_pushes_down_id_range_filter(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    path = str(tmp_path / "archive")
    archive.load_into_archive(
        make_dataframe(spark, [make_record(1), make_record(5)]), path, 1
    )
    incoming = make_dataframe(spark, [make_record(5), make_record(9)]).withColumn(
        "month_start", month_start()
    )

    new_records = archive._exclude_archived(
        incoming, archive.read_archive(spark, path), 100
    )

    assert (
        "GreaterThanOrEqual(record_id,5), LessThanOrEqual(record_id,9)"
        in get_physical_plan(new_records)
    )
    assert collect_rows(new_records.select("record_id")) == [(9,)]


@pytest.mark.parametrize("options", [{}, {"crowded_above": 1}])
def test_archive_handles_empty_loads_null_ids_and_conflicting_duplicates(
    spark, tmp_path, options
):
    path = str(tmp_path / "archive")
    null_fields = {"administration_date": None, "supplier": None}
    loads = [
        [
            *[make_record(n, **null_fields) for n in (1, 1, None, None)],
            make_record(1, **null_fields, males=0),
        ],
        [],
        [
            make_record(1),
            make_record(2),
            make_record(2, **null_fields),
            make_record(None),
            make_record(None, **null_fields),
        ],
        [make_record(None)],
    ]
    for load_id, rows in enumerate(loads, start=1):
        archive.load_into_archive(make_dataframe(spark, rows), path, load_id, **options)

    stored = archive.read_archive(spark, path).select("load_id", "record_id")
    sorted_rows = collect_rows(stored.orderBy(*stored.columns))
    assert sorted_rows == [(1, None), (1, 1), (1, 1), (3, None), (3, 2), (4, None)]


def test_archive_job_reports_added_records(spark, tmp_path):
    for load_id in (1, 2):
        data_dir = append_table_files(
            tmp_path / "data", vaccinations=[make_record(load_id)]
        )
        summary = jobs.archive_records(spark, data_dir, str(tmp_path), load_id)
        assert collect_rows(summary) == [(date(2021, 6, 1), load_id, 1, 10 * load_id)]


def test_ranking_is_globally_sorted_across_output_files(spark, sample_dir, tmp_path):
    jobs.records_ranked_by_doses(spark, sample_dir, str(tmp_path))
    part_files = sorted(tmp_path.rglob("*.parquet"))
    ranks = [
        rank for file in part_files for rank in pq.read_table(file)["place"].to_pylist()
    ]
    assert len(part_files) > 1
    assert ranks == list(range(1, 60_001))


def test_current_records_are_sorted_only_after_shuffle(spark, revisions):
    records = make_dataframe(spark, [make_record(n, males=n) for n in (1, 1, 2, 3)])
    changes = revisions(upsert(1, 2, JULY, males=20), make_delete_revision(2, 3, JULY))

    current = get_current_records(records, changes)

    pre_shuffle_plan = get_physical_plan(current).rsplit(" Exchange ", 1)[1]
    assert "Sort" not in pre_shuffle_plan
    assert sorted(row.males for row in current.collect()) == [1, 20]


def test_distinct_records_shuffles_once_into_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaxtally.operators.skew.ROWS_PER_TASK", 200)
    data_dir = append_table_files(
        tmp_path, vaccinations=[make_record(n, males=n) for n in range(4000)]
    )

    result = jobs.distinct_records(spark, data_dir)

    plan = get_physical_plan(result)
    assert plan.count(" Exchange ") == 1 and "Aggregate" not in plan
    assert "Sort" not in plan.split(" Exchange ")[1]
    partition_sizes = [
        size for _, size in collect_rows(result.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 260


@pytest.mark.parametrize("crowded_above", [1, 3, 10**6])
def test_distinct_records_handles_hash_collisions_and_shared_ids(spark, crowded_above):
    # Spark's hash skips nulls, so these two payloads produce the same hash.
    null_males = {"males": None, "females": 5}
    null_females = {"males": 5, "females": None}
    rows = [
        *[make_record(n) for n in (3, 1, 3, None, 2, None)],
        *[make_record(n, **null_males) for n in (4, 6)],
        *[make_record(n, **null_females) for n in (5, 5)],
        make_record(1, supplier="a"),
        make_record(None, supplier=None),
    ]

    result = listing.distinct_records(make_dataframe(spark, rows), crowded_above)

    counts = result.select(
        "first_record_id", "supplier", "males", "copies", "submissions"
    )
    assert collect_rows(counts.orderBy("first_record_id", "supplier")) == [
        (None, None, 4, 1, 1),
        (1, "A", 4, 6, 4),
        (1, "a", 4, 1, 1),
        (4, "A", None, 2, 2),
        (5, "A", 5, 2, 1),
    ]


def test_distinct_records_aggregates_hot_keys_before_shuffle(spark, tmp_path):
    rows = [*[make_record(n // 2) for n in range(40)], make_record(20, males=0)]
    data_dir = append_table_files(tmp_path, vaccinations=rows)

    result = listing.distinct_records(read_records(spark, data_dir), crowded_above=10)

    plan_above_semi_join = get_physical_plan(result).split("LeftSemi")[0]
    assert "partial_count" in plan_above_semi_join.rsplit(" Exchange ", 1)[1]
    assert_matches_sql(
        result, load_sql_definition("records/distinct_records"), data_dir
    )
