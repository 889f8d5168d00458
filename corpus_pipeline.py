"""Pipeline that turns raw documents into token ids for language model training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the ``documents`` columns and any extra columns, regardless of name. Text
is never truncated, nulls in columns other than ``text`` are passed through, and every stage
returns an empty table for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from vaxtally.llm import (
    corpus,
    decontamination,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
    vocabulary,
)
from vaxtally.workspace import output_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or unlike those labelled as good.

    The score threshold is inclusive. Duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_quality(docs, corpus.read_trusted_ids(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last).

    Identical rows are reduced to one. Rows with null or empty text are never deduplicated.
    """
    return near_duplicates.deduplicate(docs)


def drop_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Rows with null or empty text are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.filter_uncontaminated(
        docs, corpus.read(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` if present.

    All rows are kept, including duplicates. Null or empty text is left unchanged.
    """
    redacted_df = secret_scan.redact(docs, secret_scan.fit(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece token ids. Null or empty text yields no ids.

    Existing ``ids``, ``n_ids`` and ``round_trip`` columns are overwritten.
    """
    model = vocabulary.load(corpus.resolve_tokenizer_path(corpus.PIECE_MODEL))
    encoded_df = pieces.encode(docs, model).drop("text")
    return encoded_df.withColumn("n_ids", size("ids").cast("long"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_overlap),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    If ``target`` is given, the outputs are saved there in a new directory per stage.
    """
    docs = corpus.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        path = output_path(spark, target, name)
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs
