"""Score documents by their likelihood under a subword lattice model and a word model.

The lattice model sums over all segmentations of a text into the pieces of an existing vocabulary,
each weighted by the product of its pieces' probabilities (Kudo, 2018). The word model is a unigram
model with add-one smoothing that serves as a baseline.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    zeroifnull,
)

from vaxtally.llm.batches import (
    MEGABYTE,
    BoundedCache,
    with_arrow_columns,
    lengths_to_segment_ids,
    cache_per_worker,
    lookup_indices,
    rebatch,
)
from vaxtally.llm.corpus import text_or_empty
from vaxtally.llm.fingerprints import split_words
from vaxtally.llm.lattice import PieceTrie
from vaxtally.llm.vocabulary import Vocabulary
from vaxtally.operators.arrow import sum_over_batches
from vaxtally.workspace import materialize

FREQUENT_WORD_BYTES = 12 * MEGABYTE

# End-of-document token. Words are never empty, so it cannot collide with one.
_END_TOKEN = ""


class LikelihoodModel(NamedTuple):
    """A fitted model: the token count table, its totals, and the piece log probabilities."""

    counts: DataFrame
    frequent: pa.Table
    n_tokens: int
    n_distinct: int
    n_documents: int
    vocabulary: Vocabulary
    log_probabilities: np.ndarray


def fit(
    train_docs: DataFrame,
    vocabulary: Vocabulary,
    corpus_weight: float = 0.5,
    frequent_bytes: int = FREQUENT_WORD_BYTES,
) -> LikelihoodModel:
    """Count the words in ``text`` and adapt the piece probabilities to those counts.

    The set of pieces is unchanged. Their probabilities interpolate between the vocabulary's own
    and, with weight ``corpus_weight``, the expected piece frequencies in the training words. With
    a weight of 0 or no training rows, the vocabulary's scores are used as is.

    The counts remain a DataFrame. Only the most frequent words, up to ``frequent_bytes``, are
    collected to the driver.
    """
    if not 0 <= corpus_weight < 1:
        raise ValueError("The corpus weight must be at least 0 and below 1")
    partial_counts = train_docs.select(text_or_empty()).mapInArrow(
        _count_tokens, "word string, count long"
    )
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )

    tier = floor(4 * log2("count"))
    tier_stats = counts.groupBy(tier.alias("tier")).agg(
        F.sum("count").alias("tokens"),
        count("*").alias("words"),
        F.sum(octet_length("word") + 12).alias("size"),
        F.sum(when(col("word") == _END_TOKEN, col("count")).otherwise(0)).alias("ends"),
    )
    tier_stats = sorted(tier_stats.collect(), reverse=True)
    cumulative_bytes = np.cumsum([row.size for row in tier_stats])
    top_tiers = [
        row.tier
        for row, size in zip(tier_stats, cumulative_bytes)
        if size <= frequent_bytes
    ]
    frequent = counts.where(tier.isin(top_tiers)).toArrow()

    log_probabilities = vocabulary.log_probabilities
    if tier_stats and corpus_weight:
        expected_counts = _expected_piece_counts(counts, vocabulary)
        with np.errstate(divide="ignore"):
            corpus_term = np.log(
                corpus_weight * expected_counts / expected_counts.sum()
            )
        log_probabilities = np.logaddexp(
            np.log1p(-corpus_weight) + log_probabilities, corpus_term
        )
    totals = (
        sum(row[name] for row in tier_stats) for name in ("tokens", "words", "ends")
    )
    return LikelihoodModel(counts, frequent, *totals, vocabulary, log_probabilities)


def score(docs: DataFrame, model: LikelihoodModel) -> DataFrame:
    """Score each row of ``docs``, including duplicates, returning ``doc_id`` and these columns.

    - ``n_tokens``: the word count plus one end token. ``n_known``: how many were seen in training.
    - ``base_score``: the log10 probability of the tokens under the word model.
    - ``score``: the log10 probability of the full text and end token under the lattice model.
    - ``vocabulary_score``: the same, using only the vocabulary's original scores.

    ASCII letters are lowercased first. A null text is treated as empty, so only its end token is
    scored. If the training set was empty, every token maps to the unknown token and ``base_score``
    is 0. Other columns of ``docs`` are ignored, and empty input returns no rows.

    Frequent words, which include all hot keys, are looked up within each task to avoid join skew.
    The remaining words are joined against the count table.
    """
    scorer_args = (model.frequent, tuple(model.vocabulary), model.log_probabilities)
    get_scorer = cache_per_worker(docs.sparkSession, _Scorer, *scorer_args)
    schema = (
        "n_words long, n_frequent long, frequent_sum double, rare array<string>, "
        "score double, vocabulary_score double"
    )
    texts = docs.select("doc_id", "text")
    scored = with_arrow_columns(
        texts, [text_or_empty()], lambda t: get_scorer().score(t), schema, 4 * MEGABYTE
    )
    scored = materialize(
        scored.drop("text").withColumn("row", monotonically_increasing_id())
    )

    rare_stats = (
        scored.select("row", explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"), F.sum(log10(col("count") + 1)).alias("rare_sum")
        )
    )
    n_tokens = col("n_words") + 1
    n_known = col("n_frequent") + zeroifnull("n_rare") + min(model.n_documents, 1)
    end_log_count = log10(lit(model.n_documents + 1))
    log_numerator = col("frequent_sum") + zeroifnull("rare_sum") + end_log_count
    log_denominator = log10(lit(model.n_tokens + model.n_distinct + 1))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        (log_numerator - n_tokens * log_denominator).alias("base_score"),
        "score",
        "vocabulary_score",
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, 8 * MEGABYTE):
        word_counts = split_words(
            pc.ascii_lower(batch.column(0))
        ).strings.value_counts()
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(batch)]})


def _expected_piece_counts(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    get_trie = cache_per_worker(
        counts.sparkSession, lambda *args: PieceTrie(Vocabulary(*args)), *vocabulary
    )
    weights = vocabulary.log_probabilities
    end_id = vocabulary.end_id

    def count_pieces(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        totals = np.zeros(len(weights))
        for chunk in rebatch([batch], MEGABYTE // 16):
            word_counts = chunk["count"].to_numpy()
            is_end = pc.equal(chunk["word"], _END_TOKEN).to_numpy(zero_copy_only=False)
            prefixed = pc.binary_join_element_wise(
                "", chunk["word"].cast(pa.string()), " "
            )
            totals += (
                get_trie()
                .lattices(prefixed)
                .expected_counts(weights, word_counts * ~is_end)
            )
            totals[end_id] += word_counts[is_end].sum()
        return np.flatnonzero(totals), totals[totals != 0]

    piece_ids, sums = sum_over_batches(counts.select("word", "count"), count_pieces)
    return np.bincount(piece_ids, sums, len(weights))


class _Scorer:
    """Scores texts using the model state cached in each Python worker."""

    def __init__(
        self, frequent: pa.Table, vocabulary: tuple, log_probabilities: np.ndarray
    ):
        self.words = frequent["word"].combine_chunks().cast(pa.string())
        self.log_counts = np.append(np.log10(frequent["count"].to_numpy() + 1), 0.0)
        self.vocabulary = Vocabulary(*vocabulary)
        self.trie = PieceTrie(self.vocabulary)
        self.weights = np.stack(
            [log_probabilities, self.vocabulary.log_probabilities], axis=1
        )
        self.memo = BoundedCache(self._marginals)

    def score(self, texts: pa.Array) -> list[pa.Array]:
        texts = pc.ascii_lower(texts)
        return [*self._by_words(texts), *self._by_pieces(texts)]

    def _by_words(self, texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        encoded = words.strings.dictionary_encode()
        indices = lookup_indices(self.words, encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        sums = np.bincount(
            lengths_to_segment_ids(words.counts()), self.log_counts[indices], len(texts)
        )
        rare_words = words.where(indices < 0)
        return [
            pa.array(words.counts()),
            pa.array(words.counts() - rare_words.counts()),
            pa.array(sums, pa.float64()),
            pa.ListArray.from_arrays(rare_words.offsets, rare_words.strings),
        ]

    def _by_pieces(self, texts: pa.Array) -> list[pa.Array]:
        """Sum each text's span log probabilities. This is exact, as no piece crosses spans."""
        spans, offsets = self.vocabulary.stretches(texts)
        marginals = self.memo(spans).flatten().to_numpy().reshape(-1, 2)
        text_indices = lengths_to_segment_ids(np.diff(offsets))
        end_scores = self.weights[self.vocabulary.end_id]
        return [
            pa.array(
                (np.bincount(text_indices, span_scores, len(texts)) + end_score)
                / np.log(10)
            )
            for span_scores, end_score in zip(marginals.T, end_scores)
        ]

    def _marginals(self, spans: pa.Array) -> pa.Array:
        log_marginals = self.trie.lattices(spans).log_marginals(self.weights)
        return pa.FixedSizeListArray.from_arrays(pa.array(log_marginals.ravel()), 2)
