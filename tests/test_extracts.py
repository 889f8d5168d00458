"""Tests for the sort order of drill-down extracts."""

from tests.builders import append_table_files, make_record
from tests.comparison import collect_rows
from vaxtally.extracts import jobs


def test_records_sorted_by_total_doses_descending_with_nulls_last(spark, tmp_path):
    int32_max = 2**31 - 1
    doses = {
        1: (5, 5),
        2: (None, int32_max),
        3: (int32_max, int32_max),
        4: (-3, 1),
        5: (int32_max, 0),
        6: (9, 1),
    }
    rows = [
        make_record(record_id, first_dose=first, second_dose=second)
        for record_id, (first, second) in doses.items()
    ]
    result = jobs.records_by_doses(
        spark, append_table_files(tmp_path, vaccinations=rows)
    )
    assert [row[0] for row in collect_rows(result)] == [3, 5, 1, 6, 4, 2]


def test_records_sorted_globally_across_partitions(spark, sample_dir):
    rows = collect_rows(
        jobs.records_by_doses(spark, sample_dir).select("first_dose", "second_dose")
    )
    dose_totals = [-float("inf") if None in row else sum(row) for row in rows]
    assert len(dose_totals) == 60_000 and dose_totals == sorted(
        dose_totals, reverse=True
    )
