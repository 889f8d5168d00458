"""Tests for the CRF secret tagger. All credentials in these tests are synthetic."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import documents, random_text, read_table_rows
from vaxtally.llm import crf, secret_scan
from vaxtally.llm.corpus import read
from vaxtally.llm.secret_examples import make_examples


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return secret_scan.fit(read(spark, sample_dir, "documents"))


def tagged(texts: list[str], tagger) -> list[list[str]]:
    spans_by_row = secret_scan.find_spans(pa.array(texts), tagger)
    return [
        [
            text[span.start : span.end]
            for span in spans_by_row.get(i, [])
            if span.kind == "tagged"
        ]
        for i, text in enumerate(texts)
    ]


def path_score(emissions, transitions, tags) -> float:
    return (
        emissions[range(len(tags)), tags].sum()
        + transitions[(0, *tags), (*tags, 0)].sum()
    )


def test_viterbi_finds_highest_scoring_tag_sequence():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 10])
    for _ in range(30):
        emissions = rng.normal(-1, 4, (10, 3)) * [0, 1, 1]
        transitions = rng.normal(size=(3, 3))
        tags = crf.decode(emissions, transitions, offsets)
        for seq_tags, scores in zip(
            np.split(tags, offsets[1:-1]), np.split(emissions, offsets[1:-1])
        ):
            paths = product(range(3), repeat=len(seq_tags))
            assert tuple(seq_tags) == max(
                paths, key=lambda path: path_score(scores, transitions, path)
            )


def test_crf_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = crf.CrfModel(rng.normal(size=(6, 2)), rng.normal(size=(3, 3)))
    features = rng.integers(6, size=(2, 5))
    tags = np.array([1, 0, 1, 2, 0])

    def compute_loss() -> float:
        total = 0
        for seq_tags, scores in zip(
            np.split(tags, [1]), np.split(model.emissions(features), [1])
        ):
            paths = product(range(3), repeat=len(seq_tags))
            total += np.logaddexp.reduce(
                [path_score(scores, model[1], path) for path in paths]
            )
            total -= path_score(scores, model[1], seq_tags)
        return total

    for parameter, gradient in zip(
        model, crf.compute_gradient(model, features, tags, np.array([0, 1, 5]))
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_detects_unseen_secrets_with_high_precision_and_recall(tagger):
    examples = make_examples(
        [random_text(seed, 30) for seed in range(50)], 1500, seed=1
    )
    spans_by_row = secret_scan.find_spans(
        pa.array([text for text, _ in examples]), tagger
    )
    predicted = {
        (i, pos)
        for i in spans_by_row
        for span in spans_by_row[i]
        for pos in range(span.value_start, span.end)
    }
    expected = {
        (i, pos)
        for i, (_, spans) in enumerate(examples)
        for span in spans
        for pos in range(*span)
    }
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    "form, value",
    [
        ("curl -H 'Authorization: Bearer {}'", "Zk3vQ9xLm2Tn8RbW4yHc7PdJ5sGf"),
        ("é😀 then he pasted {} by mistake", "tok_8Hq2Lw9ZxC4vB7nM1aS6dF3gJ5kP0rTy"),
        ("mysql://admin:{}@db.example.net/shop", "Tr0ub4dor3x"),
        ("and my passphrase is {} for now", "Sunflower2024"),
    ],
)
def test_tagger_detects_secrets_missed_by_rules(tagger, form, value):
    text = f"{random_text(1, 500)} {form.format(value)} {random_text(2, 500)}"
    assert not secret_scan.find_rule_spans(text)
    assert tagged(["", "password =", text], tagger) == [[], [], [value]]


def test_tagger_ignores_prose_and_personal_data(tagger, sample_dir):
    assert not any(tagged([row["text"] for row in read_table_rows(sample_dir)], tagger))


def test_redact_replaces_each_secret_once_and_preserves_other_text(spark, tagger):
    texts = [None, "", f'é token = "{"0f" * 20}" and AKIA{"Q7" * 8} end']
    redacted = (
        secret_scan.redact(documents(spark, texts), tagger).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted] == [
        None,
        "",
        'é token = "[REDACTED]" and [REDACTED] end',
    ]
