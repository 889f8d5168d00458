"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import SCHEMAS, append_table_files
from tests.worked_example import SAMPLE_RECORDS_CSV
from vaxtally import filesystem
from vaxtally.session import open_session
from vaxtally.sources.bulk import read_csv_extract


@pytest.fixture(scope="session")
def spark():
    """Create a local Spark session with a time zone far from UTC to expose time zone bugs."""
    session = open_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def fail_commit(monkeypatch):
    """Make the next commit of a table fail, just before or just after it takes effect."""
    original_publish = filesystem.publish_text

    def inject_failure(path_substring: str, after: bool = False) -> None:
        def failing_publish(session, location: str, text: str) -> None:
            if after or path_substring not in location:
                original_publish(session, location, text)
            if path_substring in location:
                monkeypatch.setattr(filesystem, "publish_text", original_publish)
                raise OSError("The test cut the connection")

        monkeypatch.setattr(filesystem, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the sample campaign dataset (60,000 records)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a small edge-case dataset with nulls, ties, duplicates and extreme values."""
    return append_table_files(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a dataset in which every table is empty."""
    return append_table_files(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def example_csv(tmp_path_factory) -> str:
    """Write the worked example to a CSV file in its own directory."""
    path = tmp_path_factory.mktemp("example") / "records.csv"
    path.write_text(SAMPLE_RECORDS_CSV)
    return str(path)


@pytest.fixture(scope="session")
def example(spark, example_csv):
    """Load the worked example records as a DataFrame."""
    return read_csv_extract(spark, example_csv)
