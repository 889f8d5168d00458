"""Test the time series against hand-computed results and a per-dose reference implementation."""

import random
from datetime import date, timedelta

import pytest

from tests.builders import make_dataframe, make_record
from tests.comparison import collect_rows
from vaxtally.trends import coverage, series, suppliers, waits


def day(offset: int) -> date:
    return date(2021, 1, 4) + timedelta(offset)


def make_record_on_day(offset: int, **overrides) -> dict:
    return make_record(offset, administration_date=day(offset), **overrides)


def test_moving_average_fills_missing_dates_and_starts_on_seventh_day(spark):
    records_df = make_dataframe(
        spark,
        [
            make_record_on_day(0, males=14, females=-3),
            make_record_on_day(7, males=None, females=7),
        ],
    )
    daily_rows = sorted(collect_rows(series.daily_moving_average(records_df)))
    assert len(daily_rows) == 8
    assert daily_rows[-3:] == [
        (1, day(5), 0, None, None, 14),
        (1, day(6), 0, 2.0, None, 14),
        (1, day(7), 7, 1.0, 14, 21),
    ]


def test_milestones_use_unrounded_coverage(spark):
    district = {"district_id": 1, "age_range": "20-29", "site_id": 1, "residents": 10}
    records_df = make_dataframe(
        spark,
        [
            make_record_on_day(0, first_dose=2),
            make_record_on_day(1, first_dose=3),
            make_record_on_day(2, first_dose=2),
        ],
    )
    milestones_df = coverage.site_milestones(
        records_df, make_dataframe(spark, [district], "population")
    )
    assert collect_rows(milestones_df) == [(1, "20-29", 10, 7, day(1), day(1), None)]


def test_previous_share_is_zero_for_new_supplier_and_null_after_empty_month(spark):
    records_df = make_dataframe(
        spark,
        [
            make_record_on_day(0),
            make_record_on_day(30, supplier="B"),
            make_record_on_day(31),
            make_record_on_day(90),
        ],
    )
    shares = sorted(collect_rows(suppliers.share_by_month(records_df)))
    assert [row[4:] for row in shares] == [(1, None), (0.5, 1), (0.5, 0), (1, None)]


def test_empty_week_does_not_end_supplier_streak(spark):
    records_df = make_dataframe(
        spark,
        [
            make_record_on_day(0),
            make_record_on_day(21),
            make_record_on_day(22, supplier="B"),
            make_record_on_day(28, supplier="B"),
            make_record_on_day(35),
        ],
    )
    assert sorted(collect_rows(suppliers.top_supplier_streaks(records_df))) == [
        (1, day(0), day(21), 2, "A", None),
        (1, day(28), day(28), 1, "B", "A"),
        (1, day(35), day(35), 1, "A", "B"),
    ]


@pytest.mark.parametrize("site_weeks, listed", [(3000, 4), (3001, 0)])
def test_frequent_supplier_sets_min_support_is_inclusive(spark, site_weeks, listed):
    rows = [make_record(site, site_id=site) for site in range(site_weeks)]
    rows += [
        make_record(-1, site_id=site, supplier=supplier)
        for site in range(3)
        for supplier in "BC"
    ]
    assert (
        suppliers.frequent_supplier_sets(make_dataframe(spark, rows)).count() == listed
    )


def test_second_dose_wait_matches_per_dose_fifo_reference(spark):
    rng = random.Random(0)
    rows, expected = [], {}
    for region in "ABCDEF":
        counts = [
            (rng.randrange(200), rng.randrange(-1, 9), rng.randrange(9))
            for _ in range(8)
        ]
        rows += [
            make_record_on_day(n, region=region, first_dose=a, second_dose=b)
            for n, a, b in counts
        ]
        first_dose_days = sorted(
            offset for offset, doses, _ in counts for _ in range(doses)
        )
        second_dose_days = sorted(
            offset for offset, _, doses in counts for _ in range(doses)
        )
        gaps = [
            second - first for first, second in zip(first_dose_days, second_dose_days)
        ]
        overdue = sum(gap > 42 for gap in gaps)
        expected[region] = (
            len(gaps),
            sum(gaps) / len(gaps),
            overdue,
            len(first_dose_days) - len(gaps),
        )

    actual = collect_rows(waits.second_dose_wait(make_dataframe(spark, rows)))

    assert {row[0]: row[2:] for row in actual} == expected
    assert any(overdue for _, _, overdue, _ in expected.values())
