"""Example-based and property-based tests for the four reports."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_dataframe, make_record
from tests.comparison import assert_tables_equal, collect_rows
from vaxtally.reports import boosters, peaks, suppliers, zones
from vaxtally.schema import AGES_30_TO_89, COUNT_COLUMNS
from vaxtally.sources.tables import read_records

JUNE_1 = date(2021, 6, 1)
JUNE_3 = date(2021, 6, 3)

CHANGES = st.fixed_dictionaries(
    {
        "administration_date": st.sampled_from([JUNE_1, JUNE_3, None]),
        "supplier": st.sampled_from(["A", "B", "", None]),
        "region": st.sampled_from(["LOM", "SIC", None]),
        "age_range": st.sampled_from(["0-12", "90+", "20-29"]),
        **dict.fromkeys(COUNT_COLUMNS, st.none() | st.integers(-(2**31), 2**31 - 1)),
    }
)
RECORDS = st.lists(CHANGES, min_size=5, max_size=30).map(
    lambda overrides: [
        make_record(record_id, **fields) for record_id, fields in enumerate(overrides)
    ]
)


def test_zone_averages(example):
    assert sorted(collect_rows(zones.zone_averages(example))) == [
        ("Autonomous Provinces", 2, 4.0, 5.0),
        ("Islands", 1, 5.0, None),
        ("North", 3, 14.0, 12.0),
        ("South", 1, 7.0, 9.0),
    ]


def test_zone_averages_with_custom_zones_and_threshold(example):
    overlapping = {"Centre": ["Lazio", "Toscana"], "North": ["Lombardia", "Toscana"]}
    report = zones.zone_averages(
        example, booster_above=0, zones=overlapping, default_zone="Rest"
    )
    assert sorted(row[:2] for row in collect_rows(report)) == [
        ("Centre", 2),
        ("North", 3),
        ("Rest", 3),
    ]


def test_top_doses_are_sorted_and_keep_duplicates_and_nulls(example):
    assert collect_rows(peaks.top_doses(example, "first_dose")) == [
        (None, 70, "SIC"),
        (JUNE_1, 50, "SIC"),
        (JUNE_3, 45, "SAR"),
        (JUNE_1, 40, "SIC"),
        (JUNE_1, 40, "SIC"),
    ]
    assert collect_rows(peaks.top_doses(example, "second_dose")) == [
        (None, 70, "SIC"),
        (JUNE_1, 60, "SIC"),
        (JUNE_1, 60, "SIC"),
        (JUNE_1, 10, "SIC"),
        (JUNE_3, None, "SAR"),
    ]


def test_top_dose_pairs_are_distinct_and_sorted(example):
    assert collect_rows(peaks.top_dose_pairs(example)) == [
        (JUNE_1, 50, "SIC", 60, "SIC"),
        (JUNE_1, 40, "SIC", 60, "SIC"),
        (JUNE_1, 50, "SIC", 10, "SIC"),
        (JUNE_1, 40, "SIC", 10, "SIC"),
        (JUNE_3, 45, "SAR", None, "SAR"),
    ]
    assert collect_rows(peaks.top_dose_pairs(example, k=3)) == [
        (JUNE_1, 50, "SIC", 60, "SIC")
    ]


def test_booster_share(example):
    assert collect_rows(boosters.booster_share(example)) == [
        ("Lombardia", 66.66666666666666, ["A", "B"]),
        ("Sicilia", 50.0, ["A", "B"]),
        ("Lazio", None, ["A", "B"]),
    ]


@pytest.mark.parametrize("suppliers_above, names", [(0, 6), (1, 3), (2, 0)])
def test_supplier_threshold_ignores_null_suppliers(example, suppliers_above, names):
    assert boosters.booster_share(example, suppliers_above).count() == names


def test_supplier_profile(example):
    assert collect_rows(suppliers.supplier_profile(example)) == [
        ("B", 3, 0, 8, 19),
        ("A", 4, 3, 4, 3),
        ("C", 2, 0, 0, 4),
    ]


def test_supplier_profile_can_include_ages_70_to_79(example):
    assert collect_rows(suppliers.supplier_profile(example, AGES_30_TO_89))[0] == (
        "A",
        4,
        503,
        504,
        3,
    )


def test_region_code_mode_counts_nulls_but_prefers_non_null_on_tie(spark):
    codes = [("A", None), ("A", None), ("A", 3), ("B", None), ("B", 3)]
    rows = [
        make_record(record_id, supplier=supplier, istat_regional_code=code)
        for record_id, (supplier, code) in enumerate(codes)
    ]
    report = suppliers.supplier_profile(make_dataframe(spark, rows))
    assert collect_rows(report) == [("A", 1, 0, 0, None), ("B", 1, 0, 0, 3)]


@pytest.mark.parametrize(
    "report",
    [
        zones.zone_averages,
        peaks.top_dose_pairs,
        boosters.booster_share,
        suppliers.supplier_profile,
    ],
)
def test_reports_do_not_depend_on_row_order(spark, awkward_dir, report):
    records = read_records(spark, awkward_dir)
    shuffled = records.repartition(7, "females").sortWithinPartitions("reported_at")
    assert_tables_equal(report(shuffled), report(records))


@settings(max_examples=8, deadline=None, database=None)
@given(rows=RECORDS)
def test_top_dose_pairs_equal_top_doses_joined_on_date(spark, rows):
    records = make_dataframe(spark, rows)
    top_first, top_second = [
        collect_rows(peaks.top_doses(records, kind, k=4)) for kind in peaks.DOSE_KINDS
    ]

    pairs = collect_rows(peaks.top_dose_pairs(records, k=4))

    assert set(pairs) == {
        a + b[1:] for a in top_first for b in top_second if a[0] and a[0] == b[0]
    }
    sums = [
        float("-inf") if None in (pair[1], pair[3]) else pair[1] + pair[3]
        for pair in pairs
    ]
    assert sums == sorted(sums, reverse=True)


@settings(max_examples=8, deadline=None, database=None)
@given(rows=RECORDS)
def test_percentages_are_null_or_between_0_and_100(spark, rows):
    for _, percentage, supplier_names in collect_rows(
        boosters.booster_share(make_dataframe(spark, rows))
    ):
        assert percentage is None or 0 <= percentage <= 100
        assert supplier_names == sorted(set(supplier_names))
