"""Compare each corpus job with a brute-force reference on sample, edge-case and empty corpora."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql, collect_rows
from tests.llm import brute_force
from tests.llm.corpora import read_table_rows
from vaxtally.cli import discover_jobs
from vaxtally.definitions import load_sql_definition
from vaxtally.llm import jobs
from vaxtally.llm.corpus import PIECE_MODEL, WORD_TOKENIZER, resolve_tokenizer_path


@pytest.fixture(scope="module")
def result_of(spark, corpus_dir):
    """Yield a lookup from job to Arrow result. Jobs run concurrently to avoid idle cores."""

    def run_job(job):
        return job(spark.newSession(), corpus_dir).toArrow()

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {
            job: pool.submit(run_job, job) for job in discover_jobs(["llm"]).values()
        }
        yield lambda job: futures[job].result()


@pytest.fixture(scope="module")
def docs(corpus_dir) -> list[tuple]:
    """Return (doc_id, text) pairs sorted by ascending ID, with nulls last."""
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(corpus_dir)]
    return sorted(rows, key=lambda row: math.inf if row[0] is None else row[0])


def test_identify_languages(result_of, docs, corpus_dir):
    known_langs = {row["lang"] for row in read_table_rows(corpus_dir)} - {None}
    rows = collect_rows(result_of(jobs.identify_languages))
    assert Counter(
        (doc_id, held_out, label in known_langs) for doc_id, held_out, label, _ in rows
    ) == (
        Counter(
            (
                doc_id,
                brute_force.is_held_out(doc_id, 4),
                any(map(str.isalpha, text or "")),
            )
            for doc_id, text in docs
        )
    )
    assert all(
        0 < row[3] <= 1 if row[2] in known_langs else row[2:] == ("und", 0)
        for row in rows
    )


def test_find_secrets(result_of, docs):
    def build_expected_row(doc_id, text):
        spans = brute_force.find_rule_spans(text)
        kind_counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (kind_counts[kind] for kind in ("assign", "access", "hex"))
        return doc_id, *counts, brute_force.digest(serialized_spans), serialized_spans

    def drop_tagged_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if not span.startswith("tagged:")
        )

    actual = [
        (*row[:-1], drop_tagged_spans(row[-1]))
        for row in collect_rows(result_of(jobs.find_secrets))
    ]
    assert Counter(actual) == Counter(build_expected_row(*doc) for doc in docs)


def test_remove_repeated_passages(result_of, corpus_dir):
    definition = load_sql_definition("llm/text_without_repeats")
    assert_matches_sql(result_of(jobs.remove_repeated_passages), definition, corpus_dir)


def test_export_token_ids(result_of, docs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    start = 0
    expected = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert Counter(collect_rows(result_of(jobs.export_token_ids))) == Counter(expected)


def test_judge_quality(result_of, docs):
    rows = collect_rows(result_of(jobs.judge_quality))
    expected = [
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text in docs
    ]
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert not any(failed and is_kept for *_, failed, is_kept, _ in rows)


def test_flag_benchmark_overlap(result_of, docs, corpus_dir):
    items = {
        row["item_id"]: row["text"] for row in read_table_rows(corpus_dir, "benchmark")
    }
    windows = brute_force.benchmark_windows([text for _, text in docs], items)
    expected = [
        (doc_id, bool(matches), len(dict(matches)), len(matches))
        for (doc_id, _), matches in zip(docs, windows)
    ]
    assert Counter(collect_rows(result_of(jobs.flag_benchmark_overlap))) == Counter(
        expected
    )
    assert any(windows) or not docs


def test_group_near_duplicates(result_of, docs):
    root_indices = brute_force.find_near_duplicate_groups([text for _, text in docs])
    expected = [
        (doc_id, len(brute_force.shingles(text)), docs[root_index][0])
        for (doc_id, text), root_index in zip(docs, root_indices)
    ]
    assert Counter(collect_rows(result_of(jobs.group_near_duplicates))) == Counter(
        expected
    )


def test_encoded_pieces_decode_with_sentencepiece(result_of, docs):
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    rows = collect_rows(result_of(jobs.encode_pieces))
    decoded = [(doc_id, processor.decode(ids) or "") for doc_id, _, _, ids in rows]
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in docs)
    assert all(round_trip and n_ids == len(ids) for _, n_ids, round_trip, ids in rows)


def test_filter_urls(result_of, corpus_dir):
    pages = read_table_rows(corpus_dir, "pages")
    rows = collect_rows(result_of(jobs.filter_urls))
    expected = [
        (page["page_id"], *brute_force.site_verdict(page["url"])) for page in pages
    ]
    assert Counter((*row[:4], row[3] and row[4]) for row in rows) == Counter(expected)
    assert {row[4] for row in rows} <= {"allow", "block"}


def test_score_likelihood(result_of, docs):
    tokens = {
        doc_id: [*brute_force.words(brute_force.ascii_lower(text)), None]
        for doc_id, text in docs
    }
    train_counts = Counter(
        token
        for doc_id, _ in docs
        if not brute_force.is_held_out(doc_id, 7)
        for token in tokens[doc_id]
    )
    total = train_counts.total()
    rows = collect_rows(result_of(jobs.score_likelihood))

    assert Counter(row[0] for row in rows) == Counter(doc_id for doc_id, _ in docs)
    for doc_id, *exact_fields, base_score, score, vocabulary_score in rows:
        frequencies = [train_counts[token] for token in tokens[doc_id]]
        assert exact_fields == [
            brute_force.is_held_out(doc_id, 7),
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
        ]
        smoothed_probs = (np.array(frequencies) + 1) / (total + len(train_counts) + 1)
        assert base_score == pytest.approx(np.log10(smoothed_probs).sum(), rel=1e-10)
        assert -math.inf < score < 0 and -math.inf < vocabulary_score < 0
