"""Corpus table readers, and the column expressions and joins shared by the corpus operators."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    regexp_extract_all,
    struct,
    substring,
    unhex,
    xxhash64,
)

from vaxtally.operators.joins import as_lookup
from vaxtally.operators.ranking import top_k_per_group
from vaxtally.sources.tables import table_path
from vaxtally.workspace import materialize_and_count

WORD = r"[^\x20\x09-\x0D]+"

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

BROADCAST_BYTES = 32 * 1024 * 1024


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of documents labelled high quality and not labelled toxic."""
    is_trusted = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    return read(spark, data_dir, "labels").where(is_trusted).select("doc_id")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def text_key() -> Column:
    """Return a 16-byte hash of the text, used as a join key independent of document ids."""
    return unhex(md5(text_or_empty()))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold held out of training. False for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 2, lit(False))


def sample_excerpts(
    docs: DataFrame, label: Column, per_label: int, max_chars: int
) -> DataFrame:
    """Sample ``text`` excerpts from up to ``per_label`` distinct texts per ``label``.

    The ``place`` column ranks the excerpts within each label. The text hash determines both the
    selection and the excerpt offset, so the sample is independent of row order. Rows are counted
    and downsampled to a few times the sample size first; otherwise every task would shuffle a full
    sample of its own. Rows with a null label are dropped.
    """
    labelled = docs.select(label.alias("label"), text_or_empty().alias("text"))
    text = col("text")
    text_hash = xxhash64("text")
    start = pmod(F.hash(text), greatest(length(text) - max_chars, lit(0)) + 1) + 1
    label_stats = labelled.groupBy("label").agg(
        F.count("*").alias("rows"), F.min(text_hash).alias("lowest")
    )
    downsampled = (
        labelled.join(as_lookup(label_stats), "label")
        .where(
            (pmod(text_hash, col("rows")) < 4 * per_label)
            | (text_hash == col("lowest"))
        )
        .select(
            "label",
            text_hash.alias("draw"),
            substring(text, start, max_chars).alias("text"),
        )
    )
    return top_k_per_group(downsampled.distinct(), ["label"], ["draw"], per_label).drop(
        "draw"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def alias_passthrough_columns(
    df: DataFrame, *required_cols: str
) -> tuple[DataFrame, list[Column]]:
    """Select ``required_cols`` plus a copy of every column under a temporary alias.

    Return that DataFrame and the select expressions that restore the original columns.
    """
    aliases = [f"own_{i}" for i in range(len(df.columns))]
    restore_exprs = [
        col(alias).alias(original) for alias, original in zip(aliases, df.columns)
    ]
    return df.select(*required_cols, "*").toDF(*required_cols, *aliases), restore_exprs


def with_struct_fields(
    df: DataFrame, struct_expr: Column, names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once per row and add its fields, overwriting columns of the same name."""
    temp_cols = [unique_column_name(df, f"_{name}") for name in names]
    expanded = df.select("*", inline(array(struct_expr)).alias(*temp_cols))
    return expanded.withColumns(dict(zip(names, map(col, temp_cols)))).drop(*temp_cols)


def materialize_lookup(df: DataFrame, row_bytes: int) -> DataFrame:
    """Materialize a lookup table of fixed-width rows and add a join hint based on its size.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling the texts. Larger ones use a
    sort-merge join, which shuffles both sides and lets AQE split skewed partitions.
    """
    lookup, count = materialize_and_count(df, "lookup")
    return (
        broadcast(lookup)
        if count * row_bytes <= BROADCAST_BYTES
        else lookup.hint("merge")
    )


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have at most one row per ``text_key``."""
    join_key = unique_column_name(docs, "_key")
    struct_col = unique_column_name(docs, "_result")
    names = [name for name in results.columns if name != "text_key"]
    packed = results.select(
        col("text_key").alias(join_key), struct(*names).alias(struct_col)
    )
    joined = docs.withColumn(join_key, text_key()).join(packed, join_key, "left")
    return joined.withColumns({name: col(struct_col)[name] for name in names}).drop(
        join_key, struct_col
    )
