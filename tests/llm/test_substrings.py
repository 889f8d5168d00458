"""Tests for substring deduplication, with groups and prefixes small enough to hit all code paths."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import replace_words, documents, make_unique_words, random_text
from vaxtally.llm import exchange, substrings, suffix_tree
from vaxtally.llm.fingerprints import split_words


def removed_positions_by_row(df) -> list[set[int]]:
    rows = df.orderBy("doc_id").collect()
    return [{pos for span in row.removed for pos in range(*span)} for row in rows]


@pytest.mark.parametrize(
    "window, vocabulary, words_per_group",
    [(1, 9000, 5000), (3, 30, 40), (7, 4, 500), (20, 3, 2000)],
)
def test_matches_brute_force_across_window_sizes(
    spark, window, vocabulary, words_per_group
):
    texts = [random_text(seed, seed, vocabulary) for seed in range(150)]
    texts += [replace_words(texts[-1], pos, 2 * pos) for pos in range(20, 60)]
    result = substrings.remove_repeated_substrings(
        documents(spark, texts), window, words_per_group
    )
    assert removed_positions_by_row(result) == brute_force.find_removed_positions(
        texts, window
    )


def test_removes_maximal_spans_and_keeps_first_occurrence(spark):
    passage = make_unique_words("p", 55)
    short_passage = make_unique_words("s", 19)
    texts = [
        f"{passage} {short_passage}",
        f"a {passage} b {short_passage} c {passage}",
        passage,
    ]
    rows = (
        substrings.remove_repeated_substrings(documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [],
        [(1, 56), (77, 132)],
        [(0, 55)],
    ]
    assert [row.kept_text for row in rows] == [texts[0], f"a b {short_passage} c", ""]


def test_keeps_one_occurrence_with_duplicate_doc_ids(spark):
    texts = [f"{prefix} {random_text(1, 30)}" for prefix in "abc"]
    rows = substrings.remove_repeated_substrings(
        documents(spark, texts, [7, 7, None])
    ).collect()
    assert {(row.doc_id, row.n_removed) for row in rows} == {
        (7, 0),
        (7, 30),
        (None, 30),
    }


def test_hot_prefixes_are_extended_to_avoid_skew(spark):
    texts = [
        f"{random_text(i, 9)} {random_text(0, 12)} {random_text(-i - 9000, 9)}"
        for i in range(1, 3000)
    ]
    bitmap, n_words = substrings._find_hot_prefixes(
        documents(spark, texts), 20, above=100
    )

    def get_max_group_size(hot_prefixes: np.ndarray) -> int:
        *_, prefixes = suffix_tree.find_anchored_segments(
            split_words(pa.array(texts)), 20, hot_prefixes
        )
        return np.unique(prefixes, return_counts=True)[1].max()

    assert get_max_group_size(bitmap) < 200 < 1000 < get_max_group_size(0 * bitmap)
    assert n_words == pytest.approx(90_000, rel=0.01)


@pytest.mark.parametrize("fan_out", [3, 64])
def test_shuffle_colocates_groups_in_single_or_multiple_rounds(spark, fan_out):
    def assign_groups(batches):
        for batch in batches:
            yield batch.append_column("group", pa.array(batch["id"].to_numpy() % 22))

    def sum_by_group(records):
        totals = pa.table(records).group_by("group").aggregate([("id", "sum")])
        return pa.record_batch(
            [column.combine_chunks() for column in totals], ["group", "total"]
        )

    steps = exchange.ShuffleSteps(
        assign_groups,
        lambda records: (records, sum_by_group(records[:0])),
        sum_by_group,
    )
    result = exchange.run_shuffle(
        spark.range(1000), steps, 22, "group long, total long", fan_out
    )
    assert sorted(result.collect()) == [
        (group, sum(range(group, 1000, 22))) for group in range(22)
    ]
