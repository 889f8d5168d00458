"""Tests for the byte-level convolutional language identification model."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, right

from tests.llm.corpora import documents, read_table_rows
from vaxtally.llm import language
from vaxtally.llm.corpus import is_held_out, read


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return read(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def model(docs):
    return language.fit(docs.where(~is_held_out(4)))


@pytest.mark.parametrize("characters, accuracy", [(10**6, 0.99), (40, 0.95)])
def test_held_out_accuracy_meets_threshold(docs, model, characters, accuracy):
    held_out_df = docs.where(is_held_out(4)).withColumn(
        "text", right("text", lit(characters))
    )
    pred_df = language.detect_language(
        held_out_df.where(~col("text").rlike("[0-9]|Licen|rights")), model
    )
    assert (
        pred_df.select(avg((pred_df.lang == pred_df.lang_pred).cast("int"))).first()[0]
        >= accuracy
    )


def test_prediction_uses_full_text_not_just_prefix(spark, sample_dir, model):
    rows = read_table_rows(sample_dir)
    english, german = (
        " ".join(row["text"] for row in rows if row["lang"] == lang)
        for lang in ("en", "de")
    )
    docs = documents(spark, [english[:50_000] + german[:150_000]])
    prediction = language.detect_language(docs, model).first()
    assert (prediction.lang_pred, prediction.score) == (
        "de",
        pytest.approx(0.75, abs=0.05),
    )


def test_fit_ignores_row_order_ids_and_sources(docs, model):
    refit_model = language.fit(
        docs.where(~is_held_out(4)).select("text", "lang").repartition(5)
    )
    assert np.array_equal(refit_model.weights, model.weights)


def test_fit_includes_languages_with_only_duplicate_texts(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "repeat(chr(97 + id % 2), 9) AS text", "id % 2 AS lang"
    )
    assert language.fit(duplicates_df, examples_per_language=1).languages == ["0", "1"]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"])
    assert language.detect_language(docs, language.fit(docs)).first()[-2:] == (
        "und",
        0.0,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filter_banks = [
        rng.normal(size=(width, 257, 16)) for width in language.FILTER_WIDTHS
    ]
    model = language.LanguageModel(
        ["a", "b"], filter_banks, rng.normal(0, 0.1, (48, 2)), np.zeros(2)
    )
    windows = rng.integers(256, size=(20, 4))
    targets = np.array([0, 1, 1, 0])

    def compute_loss() -> float:
        max_pooled = np.hstack(
            [language._convolve(bank, windows).max(axis=0) for bank in filter_banks]
        )
        return -np.log(language._softmax(model, max_pooled)[range(4), targets]).mean()

    gradients = language._compute_gradients(model, windows, targets)
    for parameter, gradient in zip(
        [*filter_banks, model.weights, model.biases], gradients
    ):
        base_loss = compute_loss()
        delta = rng.normal(0, 1e-7, parameter.shape)
        parameter += delta
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
