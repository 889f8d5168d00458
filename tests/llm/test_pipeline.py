"""Tests for the corpus pipeline. All injected texts and credentials are synthetic."""

import pytest

import corpus_pipeline
from tests.comparison import collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    replace_words,
    random_text,
    read_table_rows,
    write_corpus,
)
from vaxtally.llm import pieces
from vaxtally.llm.corpus import read


def test_each_stage_removes_bad_content_and_preserves_clean_documents(
    spark, subwords, tmp_path
):
    clean_texts = [random_text(seed, 150) for seed in range(40)]
    benchmark_text = random_text(90, 25)
    dirty_texts = {
        100: " | ".join(random_text(91, 400).split()),
        101: "too short",
        102: clean_texts[0],
        103: replace_words(clean_texts[1], 70),
        104: f"{random_text(92, 70)} {replace_words(benchmark_text, 8, 16)} {random_text(93, 70)}",
        105: f"{random_text(94, 150)} password = hunter2000",
    }
    texts = dict(enumerate(clean_texts)) | dirty_texts
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text)}
            for doc_id, text in texts.items()
        ],
        "labels": [
            {"doc_id": doc_id, "quality": 1, "toxic": 0} for doc_id in range(20)
        ],
        "benchmark": [{"item_id": 0, "text": benchmark_text}],
    }

    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, tables), str(tmp_path / "out")
    )

    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    dropped_ids = [
        set(texts) - {row.doc_id for row in df.collect()} for df in stage_dfs
    ]
    assert dropped_ids == [set(range(100, end)) for end in (102, 104, 105, 105, 105)]
    expected = dict(enumerate(clean_texts)) | {
        105: dirty_texts[105].replace("hunter2000", "[REDACTED]")
    }
    decoded = collect_rows(
        pieces.decode(result, subwords).select("doc_id", "text", "n_chars")
    )
    assert sorted(decoded) == [
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.drop_low_quality, {27, 28, 29, 30, 31, 32, 47, 49}),
        (corpus_pipeline.drop_near_duplicates, {34, 38, 39, 40, 41}),
        (corpus_pipeline.drop_benchmark_overlap, {44}),
        (corpus_pipeline.redact_secrets, set()),
    ],
)
def test_stage_preserves_all_columns_of_edge_case_rows(
    spark, awkward_corpus_dir, stage, dropped
):
    docs = read(spark, awkward_corpus_dir, "documents")
    result = stage(spark, docs, awkward_corpus_dir)
    rows = result.collect()

    assert result.dtypes == docs.dtypes
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"own"}
    retained_ids = {row.doc_id for row in rows}
    assert retained_ids.isdisjoint(dropped) and retained_ids >= {
        None,
        *range(-3, 27),
        48,
    }


def test_encode_pieces_round_trips_all_edge_case_rows(spark, awkward_corpus_dir):
    docs = read(spark, awkward_corpus_dir, "documents")
    rows = corpus_pipeline.encode_pieces(spark, docs, awkward_corpus_dir).collect()
    assert [row.round_trip for row in rows] == [True] * len(
        read_table_rows(awkward_corpus_dir)
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()
