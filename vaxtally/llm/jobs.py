"""Job entry points that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from vaxtally.llm import (
    decontamination,
    language,
    likelihood,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
    substrings,
    token_files,
    urls,
    vocabulary,
)
from vaxtally.llm.corpus import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    is_held_out,
    read,
    read_trusted_ids,
    resolve_tokenizer_path,
)
from vaxtally.workspace import output_path


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", is_held_out(4))
    model = language.fit(docs.where(~col("held_out")))
    return language.detect_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    docs = read(spark, data_dir, "documents")
    return secret_scan.scan(docs, secret_scan.fit(docs)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(format_spans(filter_secrets(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def remove_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = substrings.WINDOW
) -> DataFrame:
    """Deduplicate passages of at least ``window`` words (default 20), keeping first occurrences.

    Return each document's total and removed word counts and the SHA-256 of its remaining text.
    """
    deduplicated = substrings.remove_repeated_substrings(
        read(spark, data_dir, "documents"), window
    )
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to `target/token_ids`, read them back, and checksum them per document."""
    path = output_path(spark, target, "token_ids")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    token_files.write(
        read(spark, data_dir, "documents"), path, tokenizer_path, end_id, by_word=True
    )
    return token_files.read(spark, path).select(
        "doc_id",
        "start",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document.

    ``kept`` marks the documents that pass the rules and resemble the trusted documents.
    """
    docs = read(spark, data_dir, "documents")
    return quality.judge(
        docs, quality.fit(docs, read_trusted_ids(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def flag_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing two substitutions in 13 tokens."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    flagged = decontamination.flag_contaminated(docs, benchmark)
    return flagged.select("doc_id", "contaminated", "n_items", "n_windows")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 75% of their five-word shingles."""
    grouped = near_duplicates.find_duplicate_groups(read(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id")


def encode_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    model = vocabulary.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = pieces.encode(read(spark, data_dir, "documents"), model)
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_ids"), "round_trip", "ids"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified = urls.judge(read(spark, data_dir, "pages"))
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def score_likelihood(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood, holding a seventh of the documents out of training."""
    docs = read(spark, data_dir, "documents")
    vocab = vocabulary.load(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    model = likelihood.fit(docs.where(~is_held_out(7)), vocab)
    return likelihood.score(docs, model).select(
        "doc_id",
        is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "vocabulary_score",
    )
