"""Tests for the command-line interface."""

import inspect
from datetime import date

import pytest

from tests.comparison import assert_tables_equal, read_collections
from tests.worked_example import DOCUMENT_COUNTS
from vaxtally import cli
from vaxtally.quality.jobs import late_report_nowcast
from vaxtally.sources.tables import ColumnError, read_records


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "open_session", lambda: spark)


def test_every_job_has_docstring_and_requires_only_session_and_source():
    for job in cli.discover_jobs().values():
        assert inspect.getdoc(job)
        inspect.signature(job).bind("session", "source")


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_publish_reports_writes_to_target_directory(example_csv, tmp_path, capsys):
    cli.main(
        ["publish_reports", example_csv, "--target", str(tmp_path), "--infer-types"]
    )
    assert {
        name: len(docs) for name, docs in read_collections(tmp_path).items()
    } == DOCUMENT_COUNTS
    assert "supplier_profile" in capsys.readouterr().out


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "nowcast")
    cli.main(
        [
            "late_report_nowcast",
            awkward_dir,
            "--today",
            "2022-02-15",
            "--output",
            output_path,
        ]
    )
    expected = late_report_nowcast(spark, awkward_dir, date(2022, 2, 15))
    assert_tables_equal(spark.read.parquet(output_path), expected)


def test_missing_column_raises_column_error(spark, awkward_dir, tmp_path):
    read_records(spark, awkward_dir).drop("males").write.parquet(
        f"{tmp_path}/vaccinations.parquet"
    )
    with pytest.raises(ColumnError, match="males is missing"):
        cli.main(["dose_cube", str(tmp_path)])


def test_mongodb_option_requires_connection_uri(example_csv):
    with pytest.raises(SystemExit, match="connection.uri"):
        cli.main(["zone_averages_job", example_csv, "--mongodb"])
