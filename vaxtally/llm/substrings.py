"""Deduplicate repeated substrings using suffix trees partitioned by prefix.

1. Count prefixes and extend hot ones, which start too many suffixes (Mansour et al., 2011). The
   prefixes then partition the suffixes into groups that fit in memory.
2. Shuffle each anchored suffix to its group with its surrounding words. Each group builds its
   subtree on the words themselves, so the result is exact. Deep internal nodes are the repeats.
3. Merge each document's repeats into maximal spans and remove them.

Duplicate passages are reduced to their earliest occurrence before each shuffle, so they do not
skew a group however often they occur.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from vaxtally.llm import exchange, suffix_tree
from vaxtally.llm.batches import (
    MEGABYTE,
    with_arrow_columns,
    limit_arrow_batch_size,
    lengths_to_offsets,
    cache_per_worker,
    rebatch,
    run_start_mask,
)
from vaxtally.llm.corpus import text_or_empty, unique_column_name
from vaxtally.llm.fingerprints import Words, split_words
from vaxtally.workspace import materialize_and_observe, materialize_and_release

WINDOW = 20
WORDS_PER_GROUP = 800_000

_SAMPLE_HIT_THRESHOLD = 20


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW, words_per_group: int = WORDS_PER_GROUP
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier.

    Earlier means a smaller ``doc_id`` or an earlier position in the same text; all windows are
    evaluated on the original input. Adds ``n_words``, ``n_removed``, ``removed`` (maximal spans in
    word offsets, end exclusive) and ``kept_text`` (the remaining words joined by single spaces).

    A null text has no words. Null ids sort last. Different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document, and all get the same result.
    Existing columns with the same name as an output column are replaced.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    limit_arrow_batch_size(docs.sparkSession)
    join_key = unique_column_name(docs, "_document")
    repeats_col = unique_column_name(docs, "_repeats")
    repeats_df = (
        _repeats(docs, window, words_per_group)
        .groupBy(struct("rank", "digest").alias(join_key))
        .agg(collect_set(struct("start", "end")).alias(repeats_col))
    )
    keyed_df = docs.withColumn(join_key, struct(*_document_sort_keys()))
    joined_df = keyed_df.join(
        materialize_and_release(repeats_df, "repeats"), join_key, "left"
    )
    schema = (
        "n_words long, n_removed long, removed array<struct<start long, end long>>, "
        "kept_text string"
    )
    return with_arrow_columns(
        joined_df, [text_or_empty(), col(repeats_col)], _remove_spans, schema
    ).drop(join_key, repeats_col)


def _document_sort_keys() -> list[Column]:
    """Return the ``rank`` and ``digest`` columns, which identify and order documents."""
    rank = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [rank.alias("rank"), xxhash64(text_or_empty()).alias("digest")]


def _repeats(docs: DataFrame, window: int, words_per_group: int) -> DataFrame:
    """Return possibly overlapping word spans that together cover all repeated windows."""
    texts = docs.select(text_or_empty().alias("text"), *_document_sort_keys())
    bitmap, n_words = _find_hot_prefixes(texts, window, words_per_group // 50)
    get_hot_bitmap = cache_per_worker(docs.sparkSession, np.asarray, bitmap)
    n_groups = exchange.estimate_num_groups(docs, n_words, words_per_group)
    steps = exchange.ShuffleSteps(
        lambda batches: _generate_suffixes(batches, window, get_hot_bitmap, n_groups),
        _deduplicate_suffixes,
        lambda suffixes: _find_repeated_spans(suffixes, window),
    )
    sorted_df = texts.sortWithinPartitions("digest", "rank")
    return exchange.run_shuffle(
        sorted_df, steps, n_groups, "rank long, digest long, start int, end int"
    )


def _find_hot_prefixes(
    texts: DataFrame, window: int, above: int
) -> tuple[np.ndarray, int]:
    """Return a bitmap of prefixes that start more than ``above`` suffixes, and the word count.

    Both are estimated from an evenly spread sample of suffixes across all texts. They affect only
    the group sizes: the same repeats are found regardless of the bitmap's contents.
    """
    stride = max(above // _SAMPLE_HIT_THRESHOLD, 1)

    def sample_prefix_slots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 2 * MEGABYTE):
            words = split_words(batch["text"])
            n_words = len(words.strings)
            positions = np.arange(0, n_words, stride)
            positions += np.random.default_rng(n_words).integers(
                stride, size=len(positions)
            )
            for _, _, slots in suffix_tree.prefixes(words, window):
                yield pa.record_batch({"slot": slots[positions % max(n_words, 1)]})

    counts_df = (
        texts.select("text")
        .mapInArrow(sample_prefix_slots, "slot long")
        .groupBy("slot")
        .count()
    )
    counts_df, n_samples = materialize_and_observe(
        counts_df, F.sum("count"), "prefixes"
    )
    bitmap_words = (
        counts_df.where(col("count") * stride > above)
        .groupBy(shiftright("slot", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(suffix_tree.prefix_bitmap_size(window) // 64, "<i8")
    bitmap[bitmap_words["word"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return bitmap.view(np.uint8), n_samples * stride // len(
        suffix_tree.prefix_lengths(window)
    )


def _generate_suffixes(
    batches: Iterator[pa.RecordBatch],
    window: int,
    get_hot_bitmap: Callable[[], np.ndarray],
    n_groups: int,
) -> Iterator[pa.RecordBatch]:
    """Yield batches of anchored suffixes, each suffix with the words of the windows it anchors."""
    for batch in rebatch(batches, 5 * MEGABYTE):
        words = split_words(batch["text"])
        start, anchor, end, prefix = suffix_tree.find_anchored_segments(
            words, window, get_hot_bitmap()
        )
        rows = np.searchsorted(words.offsets, start, "right") - 1
        joined_bytes = (
            Words(words.strings, words.offsets[[0, -1]])
            .joined()
            .cast(pa.binary())[0]
            .as_py()
        )
        byte_offsets = lengths_to_offsets(
            pc.binary_length(words.strings).to_numpy() + 1
        )
        spans = zip(byte_offsets[start].tolist(), (byte_offsets[end] - 1).tolist())
        yield pa.record_batch(
            {
                "group": ((prefix >> 32) % n_groups).astype(np.int32),
                "rank": batch["rank"].take(rows),
                "digest": batch["digest"].take(rows),
                "anchor": (anchor - words.offsets[rows]).astype(np.int32),
                "lead": (anchor - start).astype(np.min_scalar_type(window)),
                "reach": (end - anchor).astype(np.min_scalar_type(window)),
                "words": pa.array(
                    [joined_bytes[a:b] for a, b in spans], pa.binary()
                ).view(pa.string()),
            }
        )


def _rank_by_corpus_position(suffixes: pa.RecordBatch) -> np.ndarray:
    """Return each anchor's dense rank by corpus position. Duplicate rows share a rank."""
    keys = [suffixes[name].to_numpy() for name in ("anchor", "digest", "rank")]
    order = np.lexsort(keys)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(key[order] for key in keys))) - 1
    return ranks


def _deduplicate_suffixes(
    suffixes: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the earliest suffix per distinct word sequence, and the spans of later duplicates."""
    sequence_ids = suffixes["words"].dictionary_encode().indices.to_numpy()
    ranks = _rank_by_corpus_position(suffixes)
    order = np.lexsort([ranks, sequence_ids])
    earliest = order[run_start_mask(sequence_ids[order])]
    duplicates = np.flatnonzero(ranks > ranks[earliest][sequence_ids])
    left_lengths, right_lengths = (
        suffixes[name].to_numpy()[duplicates].astype(np.int32)
        for name in ("lead", "reach")
    )
    return suffixes.take(np.sort(earliest)), _to_document_spans(
        suffixes, duplicates, -left_lengths, right_lengths
    )


def _find_repeated_spans(suffixes: pa.RecordBatch, window: int) -> pa.RecordBatch:
    left_lengths = suffixes["lead"].to_numpy().astype(np.int64)
    segments = split_words(suffixes["words"])
    is_repeat = suffix_tree.find_repeated_windows(
        segments, left_lengths, _rank_by_corpus_position(suffixes), window
    )
    rows, offsets = np.nonzero(np.diff(is_repeat, axis=1, prepend=False, append=False))
    return _to_document_spans(
        suffixes, rows[::2], 1 - offsets[1::2], window - offsets[::2]
    )


def _to_document_spans(
    suffixes: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert the anchor-relative spans of the given rows to document-relative spans."""
    anchors = suffixes["anchor"].to_numpy()[rows]
    return pa.record_batch(
        {
            "rank": suffixes["rank"].take(rows),
            "digest": suffixes["digest"].take(rows),
            "start": (anchors + starts).astype(np.int32),
            "end": (anchors + ends).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
    words = split_words(texts)
    spans = repeats.flatten()
    text_starts = np.repeat(
        words.offsets[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(
            text_starts + spans.field(name).to_numpy(), minlength=len(words.strings) + 1
        )
        for name in ("start", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    kept_words = words.where(~is_removed)

    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[words.offsets] = False
    starts, ends = (
        np.flatnonzero(is_removed & ~mask)
        for mask in (continues_span[:-1], continues_span[1:])
    )
    span_offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(span_offsets))
    merged_spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends + 1 - text_starts], ["start", "end"]
    )
    return [
        pa.array(words.counts()),
        pa.array(words.counts() - kept_words.counts()),
        pa.ListArray.from_arrays(span_offsets, merged_spans),
        kept_words.joined(),
    ]
