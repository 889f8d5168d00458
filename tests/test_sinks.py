"""Tests for document stores and versioned tables."""

import gzip
import json
import uuid
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.builders import append_table_files, make_record
from tests.comparison import (
    assert_matches_sql,
    read_collections,
    collect_rows,
    count_stored_rows,
)
from tests.worked_example import DOCUMENT_COUNTS
from vaxtally.definitions import load_sql_definition
from vaxtally.operators.arrow import register_pickle_by_value
from vaxtally.plans.jobs import document_database_publish
from vaxtally.sinks.documents import JsonLinesStore, MongoStore
from vaxtally.sinks.jobs import record_documents_export
from vaxtally.sinks.versioned import VersionedTable

register_pickle_by_value(__name__)

JANUARY = date(2021, 1, 9)
FEBRUARY = date(2021, 2, 9)


class FakeMongoConnector(DataSource, DataSourceReader, DataSourceWriter):
    """Fake with the MongoDB connector's name and options; logs writes to the URI's directory."""

    @classmethod
    def name(cls):
        return "mongodb"

    def log(self) -> Path:
        log_dir = Path(self.options["connection.uri"].removeprefix("mongodb://"))
        return log_dir / f"{self.options['database']}.{self.options['collection']}"

    def writer(self, schema, overwrite):
        self.overwrite = overwrite
        return self

    def write(self, rows):
        message = WriterCommitMessage()
        message.lines = [json.dumps(row.asDict(), default=str) + "\n" for row in rows]
        return message

    def commit(self, messages):
        with self.log().open("w" if self.overwrite else "a") as log:
            log.writelines(line for message in messages for line in message.lines)

    def reader(self, schema):
        self.names = schema.names
        return self

    def read(self, partition):
        for document in map(json.loads, self.log().read_text().splitlines()):
            if day := document.get("administration_date"):
                document["administration_date"] = date.fromisoformat(day)
            yield tuple(map(document.get, self.names))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path), date_column="day")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, "day date, n long").coalesce(1)


def reopen_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(table.spark, table.path, table.date_column)


def numbers(df) -> list[int]:
    return sorted(row.n for row in df.collect())


def test_replace_overwrites_documents_and_append_allows_mixed_schemas(spark, tmp_path):
    store = JsonLinesStore(str(tmp_path))
    store.replace("things", spark.sql("SELECT 0 AS stale"))
    store.replace("things", spark.sql("SELECT 1 AS a"))
    store.append("things", spark.sql("SELECT '' AS b, CAST(NULL AS INT) AS c"))
    assert read_collections(tmp_path) == {"things": [{"a": 1}, {"b": "", "c": None}]}
    assert set(collect_rows(store.read(spark, "things", "a int, b string"))) == {
        (1, None),
        (None, ""),
    }


def test_large_export_is_compressed_and_round_trips(spark, tmp_path):
    region_names = ["Lazio", None, "", " Forl\u00ec\n"]
    records = [
        make_record(n, region_name=region_names[n % 4], males=-n)
        for n in range(100_001)
    ]
    data_dir = append_table_files(
        tmp_path / "data", vaccinations=[*records, records[0]]
    )

    exported = record_documents_export(spark, data_dir, str(tmp_path / "out"))

    assert_matches_sql(
        exported, load_sql_definition("sinks/record_documents"), data_dir
    )
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "out/records").glob("part-*")
    )
    assert 0 < stored_bytes < 50 * len(records)


def test_compressed_files_respect_row_limit_and_coexist_with_uncompressed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("vaxtally.sinks.documents.DOCUMENTS_PER_FILE", 4)
    store = JsonLinesStore(str(tmp_path), compressed=True)
    store.replace("things", spark.range(10, numPartitions=1).toDF("n"))
    JsonLinesStore(str(tmp_path)).append("things", spark.sql("SELECT 10 AS n"))
    part_files = (tmp_path / "things").glob("*.json.gz")
    assert sorted(
        gzip.decompress(file.read_bytes()).count(b"\n") for file in part_files
    ) == [2, 4, 4]
    assert numbers(store.read(spark, "things", "n long")) == list(range(11))


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "*"])
def test_rejects_path_unsafe_collection_names(spark, tmp_path, name):
    with pytest.raises(ValueError):
        JsonLinesStore(str(tmp_path / "store")).replace(name, spark.range(1))


def test_publishes_reports_to_database_from_session_config(
    spark, configure, example_csv, tmp_path
):
    spark.dataSource.register(FakeMongoConnector)
    configure(
        {
            MongoStore.URI_SETTING: f"mongodb://{tmp_path}",
            MongoStore.DATABASE_SETTING: "db",
        }
    )

    counts = collect_rows(document_database_publish(spark, example_csv))

    assert set(counts) == {
        (name, count, False) for name, count in DOCUMENT_COUNTS.items()
    }
    assert {path.name for path in tmp_path.iterdir()} == {
        f"db.{name}" for name in DOCUMENT_COUNTS
    }


def test_mongo_store_rejects_uri_without_database_setting(spark, configure):
    configure({MongoStore.URI_SETTING: "mongodb://db.invalid"})
    with pytest.raises(ValueError, match="Set both"):
        MongoStore.from_session(spark)


def test_mongo_store_repr_hides_password():
    # Dummy password generated for this test.
    password = uuid.uuid4().hex
    assert password not in repr(
        MongoStore(f"mongodb://someone:{password}@db.invalid", "care")
    )


def test_read_raises_before_first_commit(table):
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2), (None, 4)))
    folders_before = set(table.folders())

    table.merge(
        rows((FEBRUARY, 10)), lambda df: df.groupBy("day").agg(F.sum("n").alias("n"))
    )

    assert numbers(reopen_table(table).read()) == [1, 4, 12]
    assert [Path(folder).name for folder in folders_before - set(table.folders())] == [
        "month=202102"
    ]


@pytest.mark.parametrize("broadcast_bytes", ["-1", "10m"])
def test_upsert_can_move_row_between_partitions(
    table, rows, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    table.replace(rows((JANUARY, 1), (JANUARY, 2), (None, 3)))
    [null_date_partition] = [
        folder for folder in table.folders() if folder.endswith("month=0")
    ]
    table.upsert(rows((FEBRUARY, 1), (FEBRUARY, 4)), ["n"])
    for _ in range(2):
        stored = reopen_table(table).read().select("n", "day")
        assert sorted(collect_rows(stored)) == [
            (1, FEBRUARY),
            (2, JANUARY),
            (3, None),
            (4, FEBRUARY),
        ]
        assert numbers(table.read_days(rows((JANUARY, 0)))) == [2]
        table.compact()
    assert null_date_partition in table.folders() and len(table.folders()) == 3


def test_upserts_accumulate_then_compact_without_data_loss(table, rows):
    table.replace(rows(*[(JANUARY, n) for n in range(33)]))
    folder_counts = []
    for batch_id in range(6):
        table.upsert(
            rows((None, batch_id + 1)),
            ["n"],
            batch_id,
            rows((None, batch_id)),
            compact_at=4,
        )
        assert numbers(reopen_table(table).read()) == list(range(batch_id + 1, 33))
        folder_counts.append(len(table.folders()))
    table.upsert(rows((FEBRUARY, 0)), ["n"])
    assert folder_counts == [2, 3, 4, 5, 3, 4]
    assert [Path(folder).name for folder in table.folders()][:-1] == [
        "month=0",
        "month=202101",
    ]
    assert numbers(table.read()) == [0, *range(6, 33)]


def test_upsert_counts_stored_rows_once_and_only_when_prior_upserts_exist(table, rows):
    table.replace(rows(*[(JANUARY, n) for n in range(20)]))
    scan_counts = []
    for key in range(20, 23):
        table = reopen_table(table)
        with mock.patch.object(table, "_scan", wraps=table._scan) as scan_spy:
            table.upsert(rows((None, key)), ["n"])
        scan_counts.append(scan_spy.call_count)
    assert scan_counts == [0, 1, 0]
    assert numbers(table.read()) == list(range(23))


def test_reclaim_deletes_old_versions_and_only_reports_orphan_folders(
    table, rows, tmp_path
):
    table.replace(rows((JANUARY, 1), (FEBRUARY, 2)))
    for value in (3, 4):
        snapshot = table.read()
        table.merge(rows((FEBRUARY, value)), lambda df: df)
    orphan_dir = tmp_path / "data/1-earlier"
    in_progress_dir = tmp_path / "data/4-running"
    for folder in (orphan_dir, in_progress_dir):
        folder.mkdir()

    assert table.reclaim(keep_versions=2) == [str(orphan_dir)]
    assert (count_stored_rows(tmp_path), numbers(snapshot)) == (6, [1, 2, 3])
    table.reclaim(keep_versions=1)
    assert (count_stored_rows(tmp_path), numbers(reopen_table(table).read())) == (
        4,
        [1, 2, 3, 4],
    )
    assert orphan_dir.exists() and in_progress_dir.exists()


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            rows((JANUARY, 2)).withColumn("n", raise_error("lost").cast("long"))
        )
    assert numbers(reopen_table(table).read()) == [1]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((JANUARY, 1)))
    snapshot = table.read()
    table.replace(rows((JANUARY, 2)))
    assert numbers(snapshot) == [1]


def test_append_is_idempotent_per_batch_id(table, rows):
    table.append(rows((JANUARY, 1)), batch=0)
    reopen_table(table).append(rows((JANUARY, 1)), batch=0)
    assert numbers(reopen_table(table).read()) == [1]


def test_rejects_commit_from_concurrent_writer(table, rows):
    concurrent_writer = reopen_table(table)
    table.replace(rows((JANUARY, 1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(rows((JANUARY, 2)))


def test_small_batches_are_compacted_without_data_loss(table, rows):
    for batch_id in range(7):
        table.append(rows((JANUARY, batch_id)), batch_id, compact_at=3)
    assert len(table.folders()) == 3
    assert numbers(table.read()) == list(range(7))
    assert numbers(table.read_last_batch()) == [6]
    assert numbers(table.read_days(rows((JANUARY, 0)), without_batch=6)) == list(
        range(6)
    )


def test_read_days_prunes_partitions_and_pushes_down_filter(table, rows):
    table.replace(
        rows((JANUARY, 1), (JANUARY.replace(day=1), 2), (FEBRUARY, 3), (None, 4))
    )
    result = table.read_days(rows((JANUARY, 0), (None, 0)))
    assert numbers(result) == [1, 4]
    assert len(result.inputFiles()) == 2
    assert (
        "EqualTo(day,2021-01-09)"
        in result._jdf.queryExecution().executedPlan().toString()
    )
