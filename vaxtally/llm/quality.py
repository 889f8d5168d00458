"""Quality filtering with two heuristic rules and a likelihood ratio against trusted documents.

Unigrams, bigrams and punctuation sequences are hashed into a fixed number of buckets. The bucket
counts of the trusted documents and of the full corpus define two multinomials, and a document's
score is their mean log ratio over its features (Xie et al., 2023). Text that resembles the trusted
documents scores about zero. Everything runs in the JVM, and no text is shuffled unless there are
too many trusted ids to broadcast.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from vaxtally.functions.arrays import array_literal, evaluate_once
from vaxtally.llm.corpus import (
    WORD,
    alias_passthrough_columns,
    materialize_lookup,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
    words,
)

NUM_BUCKETS = 2**16
MIN_SCORE = -0.5
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_REPEAT_WINDOW = 3
_PUNCTUATION_PATTERN = r"\p{Punct}+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_PSEUDO_COUNT = 2

# Log ratios are fixed-point thousandths, so their sum is independent of summation order.
_UNITS_PER_NAT = 1000


def fit(docs: DataFrame, trusted: DataFrame) -> list[int]:
    """Compute the log ratio of each bucket in a single pass over ``docs``.

    ``trusted`` lists the ``doc_id`` of the reference documents; duplicate, null and unknown ids
    are ignored. Rare buckets are smoothed towards a ratio of one. If the trusted documents have no
    words, all ratios are one and only the heuristic rules reject anything.
    """
    trusted_ids = trusted.select("doc_id").distinct().withColumn("trusted", lit(True))
    labeled = docs.select("doc_id", "text").join(
        materialize_lookup(trusted_ids, 32), "doc_id", "left"
    )

    text = text_or_empty()
    pos = col("place")
    n_words = col("n_words")
    unigram = _token_bucket(col("token"))
    previous = _token_bucket(col("words")[pos - 1])
    bigram = when((pos > 0) & (pos < n_words), _bigram_bucket(previous, unigram))
    counts = (
        labeled.select("trusted", "text", evaluate_once(words(text)).alias("words"))
        .withColumn("n_words", size("words"))
        .select(
            "*",
            posexplode(concat("words", _extract_punctuation(text))).alias(
                "place", "token"
            ),
        )
        .select("trusted", stack(lit(2), unigram, bigram).alias("bucket"))
        .where(isnotnull("bucket"))
        .groupBy("bucket")
        .agg(F.count("trusted").alias("target"), F.count("*").alias("raw"))
        .collect()
    )
    trusted_fraction = sum(row.target for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * NUM_BUCKETS
    for bucket, target_count, raw_count in counts:
        ratio = (target_count + _PSEUDO_COUNT) / (
            raw_count * trusted_fraction + _PSEUDO_COUNT
        )
        log_ratios[bucket] = round(_UNITS_PER_NAT * math.log(ratio))
    return log_ratios


def judge(
    docs: DataFrame, log_ratios: Sequence[int], min_score: float = MIN_SCORE
) -> DataFrame:
    """Add quality metrics and pass/fail flags, computed over each full ``text``.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``base_failed``: there are fewer than 50 words, or more than half of them are repeated.
    - ``log_ratio``: the mean log likelihood ratio, 0 without words.
    - ``kept``: the heuristic rules pass and the ratio is at least ``min_score`` (inclusive).

    A null text is treated as empty, and so fails. All rows are preserved, including duplicates,
    and empty input returns no rows. Existing columns with the same name as an output column are
    overwritten.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
        "n_repeat_words": _count_repeated_words(col("words"), col("suspects")),
    }
    weights = array_literal(log_ratios, "long")
    zero = lit(0).cast("long")
    total = aggregate("features", zero, lambda acc, bucket: acc + weights[bucket])
    metrics = struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        (total / greatest(size("features"), lit(1)) / _UNITS_PER_NAT).alias(
            "log_ratio"
        ),
    )

    (texts, original_columns), temp_column = alias_passthrough_columns(
        docs, "text"
    ), unique_column_name(docs, "_measures")
    scored = (
        _with_feature_arrays(texts)
        .withColumn(temp_column, metrics)
        .select(*original_columns, temp_column)
    )
    scored = with_struct_fields(scored, col(temp_column), [*counts, "log_ratio"]).drop(
        temp_column
    )
    fails_rules = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    )
    passes_filter = ~fails_rules & (col("log_ratio") >= min_score)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def filter_by_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that pass :func:`judge`, with their original columns unchanged."""
    texts, original_columns = alias_passthrough_columns(docs, "text")
    return (
        judge(texts, fit(docs, trusted), min_score)
        .where("kept")
        .select(original_columns)
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a loop."""
    return transform(F.array(value), func)[0]


def _extract_punctuation(text: Column) -> Column:
    return regexp_extract_all(text, lit(_PUNCTUATION_PATTERN), 0)


def _token_bucket(token: Column) -> Column:
    return F.hash(token).bitwiseAND(NUM_BUCKETS - 1)


def _bigram_bucket(first: Column, second: Column) -> Column:
    return first.bitwiseXOR(shiftright(second, 1))


def _with_feature_arrays(texts: DataFrame) -> DataFrame:
    """Add each text's ``words``, hashed ``features`` and candidate repeat trigrams (``suspects``).

    Each trigram is packed into a long, with its hash in the high 32 bits and its position in the
    low bits. Sorting makes equal hashes adjacent, so a long text costs O(n log n), not O(n^2).
    Candidates are the trigrams that share a hash with an adjacent entry. Spark interprets
    higher-order function bodies, so those are kept small and everything else runs in separate
    steps that benefit from codegen.
    """

    def drop_first(name: str) -> Column:
        return F.slice(name, 2, size(name))

    def pack_trigram(bigram: Column, pos: Column) -> Column:
        trigram_hash = shiftleft(col("buckets")[pos], 16).bitwiseOR(bigram)
        return zeroifnull(shiftleft(trigram_hash.cast("long"), 32).bitwiseOR(pos))

    def pair_if_same_hash(current: Column, following: Column) -> Column:
        same_hash = shiftright(current.bitwiseXOR(following), 32) == 0
        return when(same_hash, F.array(current, following)).otherwise(F.array())

    steps = [
        ("words", words(text_or_empty())),
        ("buckets", transform("words", _token_bucket)),
        ("marks", transform(_extract_punctuation(text_or_empty()), _token_bucket)),
        ("later", drop_first("buckets")),
        (
            "pairs",
            transform(
                "later", lambda second, pos: _bigram_bucket(col("buckets")[pos], second)
            ),
        ),
        ("features", concat("buckets", "pairs", "marks")),
        ("later", drop_first("pairs")),
        ("runs", transform("later", pack_trigram)),
        ("runs", sort_array("runs")),
        ("later", drop_first("runs")),
        ("suspects", flatten(zip_with("runs", "later", pair_if_same_hash))),
    ]
    for name, array in steps:
        texts = texts.withColumn(name, evaluate_once(array))
    return texts


def _count_repeated_words(tokens: Column, candidates: Column) -> Column:
    """Count words in repeated trigrams, sorting the few candidates by text to compare exactly."""

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        trigram = concat_ws(
            " ", *(get(tokens, pos + shift) for shift in range(_REPEAT_WINDOW))
        )
        return struct(trigram.alias("run"), pos.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["run"].isin(
                get(trigrams, i - 1)["run"], get(trigrams, i + 1)["run"]
            )

        starts = F.filter(trigrams, is_duplicate)["at"]
        positions = transform(
            starts, lambda pos: F.array(*(pos + n for n in range(_REPEAT_WINDOW)))
        )
        return size(array_distinct(flatten(positions)))

    return _let(
        sort_array(transform(array_distinct(candidates), unpack_trigram)),
        count_covered_words,
    )
