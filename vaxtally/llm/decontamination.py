"""Detect benchmark passages in training documents, allowing for token substitutions.

A spaced seed hashes the tokens at the 1 positions of a mask and ignores the 0 positions. Document
seeds are joined with benchmark seeds, and the tokens around each hit are compared. The masks form
a lossless seed family: wherever the allowed substitutions fall in a window, at least one mask
avoids them all (Kucherov, Noé and Roytberg, 2005). Everything runs in the JVM.
"""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bit_or,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from vaxtally.functions.arrays import evaluate_once
from vaxtally.llm.corpus import (
    alias_passthrough_columns,
    materialize_lookup,
    text_key,
    text_or_empty,
    join_text_results,
)

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SIEVE_WORDS = 2**21


class OverlapConfig(NamedTuple):
    """Defines an overlap as ``window`` aligned tokens with at most ``substitutions`` mismatches."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")

    def is_lossless(self) -> bool:
        """Return whether every overlap is guaranteed to contain a matching seed."""
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        return all(
            any(placement.isdisjoint(mismatches) for placement in placements)
            for mismatches in combinations(range(self.window), self.substitutions)
        )

    def shortest_item(self) -> int:
        """Return the minimum number of tokens an item needs to produce a seed."""
        return min(map(len, self.masks))

    def margin(self) -> int:
        """Return the maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.shortest_item()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the token span and window count for each overlapping (``text_key``, ``item_id``).

    Tokens are lowercased runs of letters and digits, so case, punctuation and whitespace are
    ignored. ``first_token`` and ``end_token`` span all overlapping windows in the document. Items
    shorter than a window must match exactly and in full. Items that are null or shorter than the
    shortest mask produce no seeds and never match.
    """
    if not config.is_lossless():
        raise ValueError(f"The masks would miss some overlaps: {config}")

    width = least("n_tokens", lit(config.window))
    max_mismatches = when(width == config.window, config.substitutions).otherwise(0)
    item_seeds = _generate_seeds(benchmark, col("item_id"), config).select(
        "seed",
        col("owner").alias("item_id"),
        col("context").alias("item_context"),
        width.alias("width"),
        (width - max_mismatches).alias("required"),
    )
    context_bytes = 8 * (config.margin() + config.window)
    hits = _apply_bloom_filter(
        _generate_seeds(docs, text_key(), config), item_seeds
    ).join(materialize_lookup(item_seeds.distinct(), 64 + context_bytes), "seed")

    def is_overlap(shift: Column) -> Column:
        # A window that extends beyond either text contains a null, so its sum is null.
        window_matches = F.slice("agrees", shift + 1, col("width"))
        n_matches = aggregate(window_matches, lit(0), lambda acc, x: acc + x)
        return (size(window_matches) == col("width")) & (n_matches >= col("required"))

    token_matches = zip_with(
        "context", "item_context", lambda a, b: (a == b).cast("int")
    )
    shifts = F.filter(sequence(lit(0), lit(config.margin())), is_overlap)
    start = col("position") - config.margin() + col("shift")
    return (
        hits.withColumn("agrees", evaluate_once(token_matches))
        .withColumn("shift", explode(shifts))
        .groupBy(col("owner").alias("text_key"), "item_id")
        .agg(
            F.min(start).alias("first_token"),
            F.max(start + col("width")).alias("end_token"),
            count_distinct(start).alias("n_windows"),
        )
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the counts of overlapping benchmark items and windows.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate
    benchmark rows count once. All document rows are preserved, including duplicates, and empty
    input gives empty output. Existing columns with the same name as an output are overwritten.
    """
    overlap_counts = (
        find_overlaps(docs, benchmark, config)
        .groupBy("text_key")
        .agg(count("*").alias("n_items"), F.sum("n_windows").alias("n_windows"))
    )
    return join_text_results(docs, materialize_lookup(overlap_counts, 64)).withColumns(
        {
            "n_items": zeroifnull("n_items"),
            "n_windows": zeroifnull("n_windows"),
            "contaminated": col("n_items").isNotNull(),
        }
    )


def filter_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows not flagged by :func:`flag_contaminated`, with their original columns."""
    texts, original_cols = alias_passthrough_columns(docs, "text")
    return (
        flag_contaminated(texts, benchmark, config)
        .where(~col("contaminated"))
        .select(original_cols)
    )


def _apply_bloom_filter(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter ``seeds`` with a Bloom filter built from ``item_seeds``.

    All matching seeds pass, along with a few false positives. The filter has at most
    ``_SIEVE_WORDS`` rows of 64 bits, so only a small fraction of the document seeds is shuffled
    even when the benchmark is too large to broadcast.
    """
    word_index = pmod(shiftright("seed", 32), lit(_SIEVE_WORDS)).alias("word")
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(seed >> {6 * n} & 63))" for n in range(4))
    )
    bloom_filter = item_seeds.groupBy(word_index).agg(bit_or(bitmask).alias("set_bits"))
    joined = seeds.select("*", word_index).join(broadcast(bloom_filter), "word")
    return joined.where(col("set_bits").bitwiseAND(bitmask) == bitmask).select(
        seeds.columns
    )


def _generate_seeds(
    texts: DataFrame, source_id: Column, config: OverlapConfig
) -> DataFrame:
    """Return one seed per token position and mask, with the token hashes of enclosing windows."""
    margin = config.margin()
    position = col("position")
    tokens = regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)
    left_padding = array_repeat(lit(None).cast("long"), margin)
    padded = concat(left_padding, transform(tokens, lambda token: xxhash64(token)))

    def compute_seed(mask_id: int, mask: str) -> Column:
        offsets = [margin + i for i, bit in enumerate(mask) if bit == "1"]
        hashes = [get("padded", position + offset) for offset in offsets]
        return when(
            position + len(mask) <= col("n_tokens"), xxhash64(lit(mask_id), *hashes)
        )

    last_position = greatest(col("n_tokens") - config.shortest_item(), lit(0))
    seeds = array(
        *(compute_seed(mask_id, mask) for mask_id, mask in enumerate(config.masks))
    )
    return (
        texts.select(source_id.alias("owner"), evaluate_once(padded).alias("padded"))
        .withColumn("n_tokens", size("padded") - margin)
        .withColumn("position", explode(sequence(lit(0), last_position)))
        .withColumn("seed", explode(seeds))
        .where(col("seed").isNotNull())
        .withColumn("context", F.slice("padded", position + 1, margin + config.window))
        .drop("padded")
    )
