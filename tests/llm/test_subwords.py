"""Compare streaming Viterbi and lattice likelihoods with non-streaming reference searches."""

from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_tables_equal
from tests.llm import brute_force
from tests.llm.corpora import documents, random_text
from vaxtally.llm import likelihood, pieces
from vaxtally.llm.batches import BoundedCache
from vaxtally.llm.lattice import PieceTrie

TEXTS = [
    "",
    "The  international   committee's unbelievably long-winded reports.\n",
    "Größenwahn, déjà vu, привет мир, 漢字と𠮷 ▁ 😀",
    " " * 70 + "=" * 301 + "a" * 200,
    random_text(1, 100).replace(" ", ""),
]


@pytest.fixture(scope="module")
def codec(subwords):
    return pieces.Codec(subwords)


@pytest.mark.parametrize("text", TEXTS, ids=len)
def test_streaming_finds_optimal_path_and_matches_chunked_encoding(
    subwords, codec, text
):
    weights = subwords.log_probabilities
    prefixed_text = f" {text}" if text else ""
    piece_weights = {
        piece.decode(): weights[i] for i, piece in subwords.text_pieces().items()
    }
    for character in prefixed_text:
        piece_weights.setdefault(
            character, len(character.encode()) * weights[subwords.byte_ids[0]]
        )
    best_scores = [0.0]
    for end in range(1, len(prefixed_text) + 1):
        best_scores.append(
            max(
                best_scores[start] + piece_weights.get(prefixed_text[start:end], -1e9)
                for start in range(end)
            )
        )

    ids = list(codec.stream(prefixed_text))

    assert weights[ids].sum() == pytest.approx(best_scores[-1], abs=1e-3)
    assert codec.encode(pa.array([text])).to_pylist() == [ids]


def test_streaming_emits_ids_with_bounded_lookahead_on_infinite_input(subwords, codec):
    consumed = []
    characters = (
        consumed.append(character) or character for character in cycle(TEXTS[-1])
    )
    emitted = b"".join(
        subwords.spellings[i] for i in islice(codec.stream(characters), 1000)
    )
    assert (
        "".join(consumed).startswith(emitted.decode())
        and len(consumed) - len(emitted) <= 32
    )


@settings(max_examples=50, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=1))
def test_codec_round_trips_arbitrary_text(codec, texts):
    assert (
        codec.decode(codec.encode(pa.array(texts))).cast(pa.string()).to_pylist()
        == texts
    )


def test_decode_restores_texts_and_handles_invalid_ids(spark, subwords):
    docs = documents(spark, TEXTS)
    restored_df = pieces.decode(pieces.encode(docs, subwords).drop("text"), subwords)
    assert_tables_equal(restored_df.select(docs.columns), docs)

    utf8_lead_byte_id = subwords.byte_ids[0xC3]
    invalid_rows = [(None,), ([1, None, 2],), ([-5, 10**9],), ([utf8_lead_byte_id],)]
    decoded_df = pieces.decode(
        spark.createDataFrame(invalid_rows, "ids array<int>"), subwords
    )
    assert [row.text for row in decoded_df.collect()] == [None, "", "��", "�"]


def test_cache_stays_bounded_and_returns_correct_values():
    cache = BoundedCache(lambda keys: keys.cast(pa.int64()), capacity=5000)
    for start in range(0, 5000, 50):
        numbers = pa.array([7, *range(start, start + 100), 7])
        assert cache(numbers.cast(pa.string())) == numbers and len(cache.keys) < 500


def test_lattice_marginalizes_over_all_segmentations(subwords):
    weights = subwords.log_probabilities
    candidates = [
        (i, piece)
        for i, piece in enumerate(subwords.spellings)
        if piece and piece in " thé end".encode()
    ]

    def list_segmentations(data: bytes) -> list[list[int]]:
        matches = [
            (i, data[len(piece) :]) for i, piece in candidates if data.startswith(piece)
        ]
        return (
            [[i, *tail] for i, suffix in matches for tail in list_segmentations(suffix)]
            if data
            else [[]]
        )

    paths = list_segmentations(" thé end".encode())
    path_probs = np.exp([weights[path].sum() for path in paths])
    posteriors = np.repeat(path_probs / path_probs.sum(), list(map(len, paths)))
    lattices = PieceTrie(subwords).lattices(pa.array(["", " thé end"]))

    assert lattices.log_marginals(weights) == pytest.approx(
        [0, np.log(path_probs.sum())]
    )
    expected = 3 * np.bincount(np.concatenate(paths), posteriors, len(weights))
    assert np.allclose(lattices.expected_counts(weights, np.array([1, 3])), expected)


def test_score_equals_log_marginal_of_full_text(spark, subwords):
    model = likelihood.fit(documents(spark, [random_text(2, 500)]), subwords)
    rows = likelihood.score(documents(spark, TEXTS), model).orderBy("doc_id").collect()
    for column, scoring_model in [("score", model), ("vocabulary_score", subwords)]:
        log_probs = scoring_model.log_probabilities
        weights = brute_force.compute_piece_weights(subwords, log_probs)
        log_marginals = np.array(
            [brute_force.log_marginal(text.lower(), weights) for text in TEXTS]
        )
        expected = (log_marginals + log_probs[subwords.end_id]) / np.log(10)
        assert [row[column] for row in rows] == pytest.approx(expected)
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_fit_improves_held_out_score_and_rare_word_join_is_exact(spark, subwords):
    train_df, held_out_df = (
        documents(spark, [random_text(seed, 2000)]) for seed in (1, 2)
    )
    collected_model, joined_model = (
        likelihood.fit(train_df, subwords, frequent_bytes=n) for n in (10**6, 300)
    )
    assert 0 < len(joined_model.frequent) < 25 < len(collected_model.frequent)

    scores_df = likelihood.score(held_out_df, joined_model)

    assert_tables_equal(scores_df, likelihood.score(held_out_df, collected_model))
    assert scores_df.first().score > 0.9 * scores_df.first().vocabulary_score
