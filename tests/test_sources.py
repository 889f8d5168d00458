"""Tests for reading CSV extracts and delivered files, and for ad hoc SQL queries."""

import csv
import gzip
import io
from datetime import date
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, spark_partition_id, transform

from tests.awkward import generate_edge_case_tables
from tests.builders import (
    CSV_HEADER,
    CSV_LINE,
    MIXED_INBOX_ERRORS,
    make_delivery,
    make_dataframe,
    create_mixed_inbox,
)
from tests.comparison import (
    assert_tables_equal,
    read_collections,
    get_physical_plan,
    collect_rows,
)
from tests.worked_example import SAMPLE_RECORDS_CSV
from vaxtally.functions import csv_text
from vaxtally.schema import RECORD_COLUMNS, RECORD_SCHEMA
from vaxtally.sources import deliveries, inspection, jobs
from vaxtally.sources.bulk import read_csv_extract
from vaxtally.sources.csv_files import StoredFiles
from vaxtally.sources.tables import ColumnError

# The malformed CSV data in these tests is synthetic.


def files(spark, *contents):
    rows = [make_delivery(*id_and_content) for id_and_content in enumerate(contents)]
    return StoredFiles(make_dataframe(spark, rows, "vaccination_files"))


def reverse_columns(text: str) -> str:
    return "\n".join(
        ",".join(["extra", *reversed(line.split(","))]) for line in text.splitlines()
    )


@pytest.mark.parametrize("infer_types", [False, True])
def test_extract_resolves_columns_by_name(spark, example, tmp_path, infer_types):
    (tmp_path / "in.csv").write_text(reverse_columns(SAMPLE_RECORDS_CSV))
    records = read_csv_extract(spark, str(tmp_path / "in.csv"), infer_types=infer_types)
    assert records.schema == RECORD_SCHEMA
    assert_tables_equal(records, example)


def test_extract_handles_byte_order_mark(spark, example, tmp_path):
    (tmp_path / "in.csv").write_text(
        SAMPLE_RECORDS_CSV, encoding="utf-8-sig", newline="\r\n"
    )
    assert_tables_equal(read_csv_extract(spark, str(tmp_path)), example)


def test_extract_handles_gzip_blank_lines_and_empty_files(spark, example, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(
        gzip.compress(f"\n{SAMPLE_RECORDS_CSV}\n".encode())
    )
    (tmp_path / "nothing.csv").touch()
    assert_tables_equal(read_csv_extract(spark, str(tmp_path)), example)


def test_type_inference_preserves_count_that_overflows_declared_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text("males,supplier\n3000000000,007")
    columns = ["males", "supplier"]
    assert collect_rows(read_csv_extract(spark, str(tmp_path), columns)) == [
        (None, "007")
    ]
    assert collect_rows(read_csv_extract(spark, str(tmp_path), columns, True)) == [
        (3000000000, "007")
    ]


def test_extract_error_lists_all_duplicate_and_missing_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text(CSV_HEADER.replace("females", "MALES"))
    with pytest.raises(ColumnError, match="males is repeated, females is missing"):
        read_csv_extract(spark, str(tmp_path))


def test_extract_handles_different_column_order_per_file(spark, example, tmp_path):
    (tmp_path / "a b.csv").write_text(SAMPLE_RECORDS_CSV)
    (tmp_path / "c[1].csv").write_text(reverse_columns(SAMPLE_RECORDS_CSV))
    assert_tables_equal(read_csv_extract(spark, str(tmp_path)), example.union(example))


@settings(max_examples=10, deadline=None, database=None)
@given(
    table=st.lists(
        st.lists(st.text('a ,"é'), min_size=2, max_size=5), min_size=20, max_size=40
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_fields_round_trip_through_standard_csv_writer(spark, table, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(table)
    lines = spark.range(1).withColumn(
        "line", explode(csv_text.split_lines(lit(buffer.getvalue())))
    )
    fields = lines.select(
        transform(csv_text.split_fields(col("line")), csv_text.unescaped)
    )
    assert [parsed for (parsed,) in fields.collect()] == [*table, [""]]


def test_long_quoted_field_is_not_truncated(spark):
    long_value = "a, b " * 200_000
    content = CSV_HEADER + "\n" + CSV_LINE.replace(",A,", f',"{long_value}",')
    assert (
        deliveries.delivered_records(files(spark, content)).first().supplier
        == long_value
    )


def test_validate_lines_assigns_line_numbers_and_rejection_reasons(spark):
    unparseable_line = CSV_LINE.replace("2021-06-01", "2021-02-29").replace(
        ",4,", ", 4,"
    )
    content = "\r\n".join(
        [CSV_HEADER, CSV_LINE, "", "x,B", CSV_LINE + ",", unparseable_line]
    )
    lines = deliveries.validate_lines(files(spark, content))
    columns = ["line_number", "administration_date", "males", "reason", "bad_columns"]
    assert collect_rows(lines.select(columns).orderBy("line_number")) == [
        (2, date(2021, 6, 1), 4, None, []),
        (4, None, None, "too_few_fields", []),
        (5, date(2021, 6, 1), 4, "too_many_fields", []),
        (6, None, None, "unreadable", ["administration_date", "males"]),
    ]


def test_every_line_is_either_valid_or_quarantined(spark, awkward_dir, tmp_path):
    join_keys = ["file_id", "line_number"]
    quarantined = jobs.csv_quarantine(spark, awkward_dir, str(tmp_path))
    valid = spark.read.parquet(str(tmp_path / "lines/outcome=sound"))
    expected_valid = jobs.csv_load(spark, awkward_dir).join(
        quarantined, join_keys, "left_anti"
    )
    assert_tables_equal(valid.select(*join_keys, *RECORD_COLUMNS), expected_valid)


def test_every_inbox_entry_is_loaded_or_reported_as_rejected(spark, tmp_path):
    records = jobs.csv_load(
        spark, create_mixed_inbox(tmp_path / "in box+"), str(tmp_path / "out")
    )

    assert sorted(row.supplier for row in records.collect()) == ["A", "B", "C", "D"]
    rejected = read_collections(tmp_path / "out")["rejected_files"]
    assert (
        sorted((Path(f["file_name"]).name, f["reason"]) for f in rejected)
        == MIXED_INBOX_ERRORS
    )
    missing = {
        Path(file["file_name"]).name: file["missing_columns"] for file in rejected
    }
    assert (missing["short.csv"], missing["empty.csv"]) == (
        ["supplier"],
        sorted(RECORD_COLUMNS),
    )


def test_large_file_is_split_across_partitions_and_keeps_line_numbers(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    lines = [
        "" if n % 7 == 0 else CSV_LINE.replace(",4,", f",{n},") for n in range(2, 3000)
    ]
    (tmp_path / "large.csv").write_text("\r\n".join([CSV_HEADER, *lines]), "utf-8-sig")

    records = jobs.csv_load(spark, str(tmp_path / "large.csv"))

    rows = records.select("line_number", "males", spark_partition_id()).collect()
    line_numbers, expected, partition_ids = zip(*rows)
    assert line_numbers == expected and sorted(line_numbers) == [
        n for n in range(2, 3000) if n % 7
    ]
    assert len(set(partition_ids)) > 4
    assert " Exchange " not in get_physical_plan(records)


@pytest.mark.parametrize(
    "job",
    [jobs.csv_load, jobs.csv_quarantine, jobs.csv_header_check, jobs.csv_infer_types],
)
def test_directory_and_table_sources_give_same_results(
    spark, configure, awkward_dir, tmp_path, job
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    for file in generate_edge_case_tables()["vaccination_files"]:
        (tmp_path / file["file_name"]).write_bytes((file["content"] or "").encode())
    file_rows = deliveries.load_deliveries(spark, str(tmp_path)).files.collect()
    file_id_map = {row.file_id: int(Path(row.file_name).stem) for row in file_rows}

    def run_and_normalize(source: str) -> list[str]:
        rows = [row.asDict() for row in job(spark, source).collect()]
        duplicate_count = sum(
            row.pop("copy_of", None) is not None and row["accepted"] for row in rows
        )
        remapped = [
            row | {"file_id": file_id_map.get(row["file_id"], row["file_id"])}
            for row in rows
        ]
        return [duplicate_count, *sorted(map(repr, remapped))]

    assert run_and_normalize(str(tmp_path)) == run_and_normalize(awkward_dir)


def test_extract_and_delivery_readers_match_on_malformed_file(spark, tmp_path):
    malformed_line = '2021-6,"A, B", LOM,20-29, 7,+5,1.0,n/a,"3",,3000000000'
    lines = [CSV_HEADER, malformed_line, "", CSV_HEADER, " ", CSV_LINE + ",more"]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    records = read_csv_extract(spark, str(tmp_path))
    assert_tables_equal(
        records, jobs.csv_load(spark, str(tmp_path)).select(*RECORD_COLUMNS)
    )
    assert (None, "A, B", " LOM", "20-29", *[None] * 4, 3, *[None] * 3) in collect_rows(
        records
    )


def test_unparseable_value_does_not_narrow_inferred_type(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "males,females\n3000000000,3000000000\nn/a,1.5\n1,n/a"
    )
    records = read_csv_extract(
        spark, str(tmp_path), ["males", "females"], infer_types=True
    )
    assert records.dtypes == [("males", "bigint"), ("females", "double")]
    assert set(collect_rows(records)) == {(3000000000, 3e9), (None, 1.5), (1, None)}


def test_extract_uses_single_scan_for_files_with_different_headers(spark, tmp_path):
    for i in range(30):
        (tmp_path / f"{i}.csv").write_text(f"note_{i},males\nx,{i}")
    records = read_csv_extract(spark, str(tmp_path), ["males"])
    assert get_physical_plan(records).count("FileScan text") == 1
    assert sorted(collect_rows(records)) == [(i,) for i in range(30)]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    content = (
        "a,b,c,d,e,f,g\n1,1,1,1,2020-02-29,1,\n-2147483648,2147483648,0.5,1" + "0" * 19
    )
    content += ",,2020-02-29"
    types = inspection.inferred_types(files(spark, content)).orderBy("column_number")
    expected = ["int", "bigint", "double", "double", "date", "string", "string"]
    assert [row.inferred_type for row in types.collect()] == expected


def test_sql_exposes_records_as_dataset_view(spark, sample_dir):
    result = jobs.sql_over_records(spark, sample_dir, "SELECT count(*) FROM dataset")
    assert collect_rows(result) == [(60_000,)]


def test_sql_exposes_all_csv_extract_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"{CSV_HEADER},Cost.EUR,line\n{CSV_LINE},2.5,x\n{CSV_LINE},4,y"
    )
    (tmp_path / "b.csv").write_text("males\n1")
    query = "SELECT sum(males), sum(`cost.eur`), max(line) FROM dataset"
    assert collect_rows(jobs.sql_over_records(spark, str(tmp_path), query)) == [
        (9, 6.5, "y")
    ]
