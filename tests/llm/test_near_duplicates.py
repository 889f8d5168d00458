"""Tests for the Jaccard similarity join, using text clusters near the similarity threshold."""

import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.corpora import replace_words, documents, random_text
from vaxtally.llm import near_duplicates
from vaxtally.llm.components import connected_components
from vaxtally.llm.pigeonhole import SimilarityConfig, cluster_similar_texts


def make_near_duplicate_texts(
    seed: int, pool_sizes: list[int], members: int
) -> list[str]:
    """Build texts from random subsets of word pools, so lengths also cross size-band boundaries."""
    rng = random.Random(seed)
    pools = [[f"w{rng.randrange(400)}" for _ in range(size)] for size in pool_sizes]
    sample_specs = [
        (pool, rng.uniform(0.5, 0.9)) for pool in pools for _ in range(members)
    ]
    return [
        " ".join(rng.sample(pool, int(len(pool) * fraction) + 1))
        for pool, fraction in sample_specs
    ]


@pytest.mark.parametrize("percent", [30, 50, 75, 90, 100])
def test_partition_filter_has_no_false_negatives(percent):
    for seed in range(300):
        texts = make_near_duplicate_texts(seed, [seed % 90 + 1], members=2)
        groups = cluster_similar_texts(pa.array(texts), SimilarityConfig(1, percent))
        assert len(set(groups)) == len(
            set(brute_force.find_near_duplicate_groups(texts, 1, percent))
        )


@pytest.mark.parametrize("size", [4, 8, 12, 20, 44, 64, 84, 88, 128, 172])
def test_similarity_threshold_is_inclusive(size):
    words = [f"w{i}" for i in range(size)]
    for n_shared, n_components in [(size * 3 // 4, 1), (size * 3 // 4 - 1, 2)]:
        texts = pa.array([" ".join(words), " ".join(words[:n_shared])])
        assert (
            len(set(cluster_similar_texts(texts, SimilarityConfig(1, 75))))
            == n_components
        )


def test_groups_match_brute_force_across_small_cells(spark, monkeypatch):
    monkeypatch.setattr("vaxtally.llm.corpus.BROADCAST_BYTES", 0)
    texts = make_near_duplicate_texts(0, [3, 6, 11, 20, 24, 40, 45, 80, 90], members=40)
    result = near_duplicates.find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(1, 75), cell_bytes=2000
    )
    expected = brute_force.find_near_duplicate_groups(texts, 1, 75)
    assert [row.component_id for row in result.orderBy("doc_id").collect()] == expected
    assert 50 < len(set(expected)) < 300


def test_cluster_spanning_many_cells_merges_without_exhaustive_comparison(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(cell_docs_df, candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(cell_docs_df, candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [f"{random_text(1, 100)} copy{i}" for i in range(2000)]
    result = near_duplicates.find_duplicate_groups(
        documents(spark, texts), cell_bytes=30_000
    )

    assert result.select("component_id").distinct().collect() == [(0,)]
    assert sum(candidate_counts) < len(texts)


def test_deduplicate_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (random_text(seed, 100) for seed in range(3))
    texts = [
        text_a,
        replace_words(text_a, 9),
        text_a,
        text_b,
        text_b,
        text_c,
        replace_words(text_c, 9),
        None,
        None,
    ]
    docs = documents(spark, texts, [5, 4, None, 5, 5, None, None, 8, 8])
    deduped_rows = [row[:2] for row in near_duplicates.deduplicate(docs).collect()]
    rows_with_id = sorted(row for row in deduped_rows if row[0])
    assert (rows_with_id, len(deduped_rows)) == (
        [(4, texts[1]), (5, text_b), (8, None), (8, None)],
        5,
    )


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *[(99, leaf) for leaf in range(50, 99)],
        (45, 45),
        (99, 50),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = enumerate(brute_force.components(100, edges))
    assert sorted(labels_df.collect()) == [
        (node, root) for node, root in expected if node != root
    ]
