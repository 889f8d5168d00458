"""Builders for small test datasets. All records, sites and files are synthetic."""

import gzip
import uuid
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from vaxtally.schema import RECORD_COLUMNS, RECORD_SCHEMA

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RECORD_FIELDS = [*to_arrow_schema(RECORD_SCHEMA), ("site_id", pa.int64())]

SCHEMAS = {
    "vaccinations": pa.schema(
        [("record_id", pa.int64()), *_RECORD_FIELDS, ("reported_at", _TIMESTAMP_TYPE)]
    ),
    "vaccination_revisions": pa.schema(
        [
            ("revision_id", pa.int64()),
            ("record_id", pa.int64()),
            ("revised_at", _TIMESTAMP_TYPE),
            ("change_type", pa.string()),
            *_RECORD_FIELDS,
        ]
    ),
    "vaccination_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "received_at": _TIMESTAMP_TYPE,
            "content": pa.string(),
        }
    ),
    "sites": pa.schema(
        {
            "site_id": pa.int64(),
            "site_name": pa.string(),
            "site_type": pa.string(),
            "region": pa.string(),
            "opened_on": pa.date32(),
            "closed_on": pa.date32(),
            "successor_id": pa.int64(),
        }
    ),
    "population": pa.schema(
        {
            "district_id": pa.int64(),
            "age_range": pa.string(),
            "region": pa.string(),
            "site_id": pa.int64(),
            "residents": pa.int32(),
        }
    ),
    "region_register": pa.schema(
        {
            "region": pa.string(),
            "istat_regional_code": pa.int32(),
            "region_name": pa.string(),
        }
    ),
}

CSV_HEADER = ",".join(RECORD_COLUMNS)
CSV_LINE = "2021-06-01,A,LOM,20-29,4,6,7,3,0,0,3,Lombardia"

MIXED_INBOX_ERRORS = [
    ("_upload.csv", "hidden"),
    ("empty.csv", "no_header"),
    ("hollow.csv.gz", "no_header"),
    ("molise", "no_header"),
    ("notes.txt", "faulty_header"),
    ("short.csv", "faulty_header"),
]


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def make_record(record_id: int, **overrides) -> dict:
    """Build a valid record, then apply any column overrides."""
    values = (date(2021, 6, 1), "A", "LOM", "20-29", 4, 6, 7, 3, 0, 0, 3, "Lombardia")
    defaults = {
        "record_id": record_id,
        "site_id": 1,
        "reported_at": at("2021-06-01T18:00"),
    }
    return {**defaults, **dict(zip(RECORD_COLUMNS, values)), **overrides}


def upsert(revision_id: int, record_id: int, revised_at: datetime, **overrides) -> dict:
    """Build a revision that upserts a record."""
    return {
        **make_record(record_id, **overrides),
        **make_delete_revision(revision_id, record_id, revised_at),
        "change_type": "upsert",
    }


def make_delete_revision(
    revision_id: int, record_id: int, revised_at: datetime
) -> dict:
    """Build a revision that deletes a record."""
    ids = {"revision_id": revision_id, "record_id": record_id}
    return {**ids, "revised_at": revised_at, "change_type": "delete"}


def make_delivery(file_id: int, content: str | None) -> dict:
    """Build a ``vaccination_files`` row for a delivered CSV file."""
    metadata = {"file_id": file_id, "file_name": f"{file_id}.csv"}
    return {**metadata, "received_at": at("2021-06-02T08:00"), "content": content}


def make_dataframe(
    spark: SparkSession, rows: list[dict], table_name: str = "vaccinations"
) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table_name]))


def append_table_files(data_dir: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table in ``data_dir``."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / "_draft"
        pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), temp_path)
        temp_path.rename(table_dir / f"{uuid.uuid4()}.parquet")
    return str(data_dir)


def create_mixed_inbox(inbox: Path) -> str:
    """Create an inbox with four valid files (suppliers A-D) and the ``MIXED_INBOX_ERRORS`` cases."""

    def make_valid_csv(supplier: str) -> bytes:
        return f"{CSV_HEADER}\n{CSV_LINE.replace(',A,', f',{supplier},')}".encode()

    contents = {
        "a[1].CSV": "\ufeff".encode() + make_valid_csv("A"),
        "b.csv.gz": gzip.compress(make_valid_csv("B")),
        "c 100%.txt": make_valid_csv("C"),
        "lazio/d.csv": make_valid_csv("D"),
        "lazio/empty.csv": b"",
        "_upload.csv": make_valid_csv("E"),
        "hollow.csv.gz": gzip.compress(b""),
        "notes.txt": b"not a delivery",
        "short.csv": CSV_HEADER.replace("supplier,", "").encode(),
    }
    for subdir in ("lazio", "molise"):
        (inbox / subdir).mkdir(parents=True)
    for name, content in contents.items():
        (inbox / name).write_bytes(content)
    return str(inbox)
