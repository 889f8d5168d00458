"""Count the shingles that each distinct text shares with other texts.

The fraction of a text's shingles that occur elsewhere is an upper bound on its similarity to any
other text. Most texts fall below any useful threshold and can be pruned before the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length

from vaxtally.llm import exchange
from vaxtally.llm.batches import (
    MEGABYTE,
    with_arrow_columns,
    byte_view,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concatenate_ranges,
    rebatch,
    run_start_mask,
)
from vaxtally.llm.corpus import text_key, text_or_empty
from vaxtally.llm.pigeonhole import fingerprint_sets

TEXT_BYTES_PER_GROUP = 10 * MEGABYTE
SKETCH_SIZE = 8

_TEXT_KEY_TYPE = pa.binary(16)


def sketch_texts(docs: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id``, ``text_key``, ``n_bytes``, ``n_shingles`` and ``sketch`` for each row.

    The bottom-k sketch holds the smallest shingle fingerprints, which similar texts mostly share.
    """

    def sketch_batch(texts: pa.Array) -> list[pa.Array]:
        sets = fingerprint_sets(texts, width)
        sketch_sizes = np.minimum(sets.sizes(), SKETCH_SIZE)
        bottom_k = sets.members[
            concatenate_ranges(sets.offsets[:-1], sketch_sizes)
        ].view(np.int64)
        return [
            pa.array(sets.sizes()),
            pa.ListArray.from_arrays(lengths_to_offsets(sketch_sizes), bottom_k),
        ]

    text = text_or_empty()
    schema = "n_shingles long, sketch array<long>"
    return with_arrow_columns(
        docs.select("doc_id", "text"), [text], sketch_batch, schema
    ).select(
        col("doc_id").cast("long"),
        text_key().alias("text_key"),
        octet_length(text).alias("n_bytes"),
        "n_shingles",
        "sketch",
    )


def count_shared_shingles(docs: DataFrame, width: int, text_bytes: int) -> DataFrame:
    """Return ``n_shared``, an upper bound on shared shingles, for each ``text_key`` that has any.

    This may overcount, because shingles are compared by short hashes and duplicates of a text can
    be counted in several tasks. It never undercounts, so pruning on it loses no similar pairs.
    """
    n_groups = exchange.estimate_num_groups(docs, text_bytes, TEXT_BYTES_PER_GROUP)

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, 3 * MEGABYTE):
            sets = fingerprint_sets(batch["text"], width)
            yield pa.record_batch(
                {
                    "group": ((sets.members >> 32) % n_groups).astype(np.int32),
                    "hash": sets.members.astype(np.uint32),
                    "text_key": batch["text_key"]
                    .cast(_TEXT_KEY_TYPE)
                    .take(lengths_to_segment_ids(sets.sizes())),
                }
            )

    texts = docs.select(text_or_empty().alias("text"), text_key().alias("text_key"))
    by_shingle = exchange.ShuffleSteps(
        emit_shingles,
        _combine_shared_shingles,
        lambda batch: _find_shared_shingles(batch)[0],
    )

    # In a large corpus each shingle of a text lands in a different group, so the partial counts
    # are packed into blocks for the shuffle back by text key.
    def emit_partial_counts(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(exchange.reduce_blocks(blocks, by_shingle), 8 * MEGABYTE):
            leading_bits = byte_view(batch["text_key"])[0].view(np.uint32)[::4]
            yield batch.append_column(
                "group", pa.array((leading_bits % n_groups).astype(np.int32))
            )

    by_text = exchange.ShuffleSteps(
        emit_partial_counts,
        lambda batch: (
            _sum_shared_counts(batch, "group"),
            _sum_shared_counts(batch[:0]),
        ),
        _sum_shared_counts,
    )
    blocks = exchange.shuffle_blocks(
        texts.sortWithinPartitions("text_key"), by_shingle, n_groups
    )
    return exchange.run_shuffle(
        blocks, by_text, n_groups, "text_key binary, n_shared long"
    )


def _sum_shared_counts(credits: pa.RecordBatch, *also_by: str) -> pa.RecordBatch:
    keys = ["text_key", *also_by]
    sums = (
        pa.table(credits)
        .group_by(keys, use_threads=False)
        .aggregate([("n_shared", "sum")])
    )
    return pa.record_batch(
        [column.combine_chunks() for column in sums], [*keys, "n_shared"]
    )


def _combine_shared_shingles(
    records: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Deduplicate records by shingle and count each text's shared shingles within the batch.

    A shared shingle is forwarded with a null ``text_key``, which marks it as shared for any other
    text that contains it.
    """
    shared_counts, is_first, is_shared = _find_shared_shingles(records)
    deduplicated = records.filter(is_first)
    text_keys = pc.if_else(is_shared[is_first], None, deduplicated["text_key"])
    return (
        deduplicated.drop_columns("text_key").append_column("text_key", text_keys),
        shared_counts,
    )


def _find_shared_shingles(
    records: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return shared counts per text and two masks: one record per shingle, and shared shingles."""
    shingles = (
        records["group"].to_numpy().astype(np.int64) << 32 | records["hash"].to_numpy()
    )
    encoded_keys = records["text_key"].dictionary_encode()
    order = np.argsort(shingles)
    text_ids = encoded_keys.indices.fill_null(-1).to_numpy()[order]
    is_run_start = run_start_mask(shingles[order])
    run_ids = np.cumsum(is_run_start, dtype=np.int32) - 1
    is_shared_run = np.zeros(np.count_nonzero(is_run_start), bool)
    is_shared_run[
        run_ids[(run_start_mask(text_ids) & ~is_run_start) | (text_ids < 0)]
    ] = True

    counts = np.bincount(
        text_ids[is_shared_run[run_ids] & (text_ids >= 0)],
        minlength=len(encoded_keys.dictionary),
    )
    columns = {
        "text_key": encoded_keys.dictionary.cast(pa.binary()),
        "n_shared": counts,
    }
    is_first, is_shared = np.zeros((2, len(order)), bool)
    is_first[order], is_shared[order] = is_run_start, is_shared_run[run_ids]
    return pa.record_batch(columns).filter(counts > 0), is_first, is_shared
