"""Language identification with a small convolutional network over UTF-8 bytes.

Filters of several widths are convolved over a fixed-length byte window, and their max-pooled
activations feed a softmax over the languages. Each document is split into windows, whose
probabilities are averaged, weighted by letter count.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from vaxtally.llm.batches import (
    with_arrow_columns,
    byte_view,
    lengths_to_segment_ids,
    concatenate_ranges,
)
from vaxtally.llm.corpus import sample_excerpts, text_or_empty
from vaxtally.llm.optimizer import Adam
from vaxtally.operators.ranking import top_k

UNDETERMINED = "und"

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

_PADDING = 256
_WINDOWS_PER_STEP = 64
_TRAINING_STEPS = 600


class LanguageModel(NamedTuple):
    """Network parameters. Each filter bank has shape (width, byte value or padding, filter)."""

    languages: list[str]
    banks: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray


def fit(
    labelled_docs: DataFrame,
    examples_per_language: int = 1000,
    max_examples: int = 50_000,
    excerpt_chars: int = 1000,
) -> LanguageModel:
    """Train the network on a bounded sample of the ``text`` and ``lang`` columns.

    The sample has one excerpt per text, capped at ``examples_per_language`` for each language and
    ``max_examples`` in total. Texts are selected by hash, so the model does not depend on row
    order or partitioning. Rows with a null label or no letters are skipped.
    """
    label = when(_has_letter(text_or_empty()), col("lang").cast("string"))
    stratified = sample_excerpts(
        labelled_docs, label, examples_per_language, excerpt_chars
    )
    sample = top_k(stratified, ["place", "label"], max_examples).toArrow()
    return _train(sample["text"].combine_chunks(), sample["label"].to_pylist())


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full ``text`` as the only input.

    Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model had
    no training data. Ties go to the label that sorts first. All rows are preserved, including
    duplicates, and empty input gives empty output. Existing columns with the same name as an
    output are overwritten.
    """
    labels = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array, has_letter: pa.Array) -> list[pa.Array]:
        probs = np.zeros((len(texts), len(labels)))
        if model.languages:
            probs[:, :-1] = _document_probabilities(model, texts)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False)
        label_ids = np.where(is_classifiable, probs.argmax(axis=1), len(labels) - 1)
        return [
            labels.take(label_ids),
            pa.array(probs[np.arange(len(texts)), label_ids].clip(0, 1)),
        ]

    text = text_or_empty()
    return with_arrow_columns(
        docs, [text, _has_letter(text)], predict, "lang_pred string, score double"
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _document_probabilities(model: LanguageModel, texts: pa.Array) -> np.ndarray:
    data, offsets = byte_view(pc.utf8_lower(texts))
    n_windows = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
    doc_idx = lengths_to_segment_ids(n_windows)
    starts = offsets[doc_idx] + WINDOW_BYTES * concatenate_ranges(
        np.zeros_like(n_windows), n_windows
    )
    lengths = offsets[doc_idx + 1] - starts

    totals = np.zeros((len(texts), len(model.languages)))
    padded = np.append(data.astype(np.int16), np.int16(_PADDING))
    for batch_start in range(0, len(starts), _WINDOWS_PER_STEP):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_STEP)
        windows = _extract_windows(padded, starts[batch], lengths[batch])
        pooled = np.hstack(
            [_convolve(bank, windows).max(axis=0) for bank in model.banks]
        )
        n_letters = ((windows >= ord("a")) & (windows != _PADDING)).sum(axis=0)
        np.add.at(
            totals, doc_idx[batch], _softmax(model, pooled) * (n_letters[:, None] + 1)
        )
    return totals / totals.sum(axis=1, keepdims=True)


def _extract_windows(
    padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return one window per column, right-padded with the last element of ``padded``."""
    positions = np.arange(WINDOW_BYTES)[:, None]
    return padded[np.where(positions < lengths, starts + positions, -1)].astype(np.intp)


def _convolve(bank: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Convolve the windows with a filter bank, returning shape (position, window, filter).

    With one-hot byte inputs, the convolution reduces to a sum of table lookups.
    """
    n_positions = len(windows) - len(bank) + 1
    feature_map = bank[0].take(windows[:n_positions], axis=0)
    for shift in range(1, len(bank)):
        feature_map += bank[shift].take(windows[shift : shift + n_positions], axis=0)
    return feature_map


def _softmax(model: LanguageModel, pooled: np.ndarray) -> np.ndarray:
    logits = np.maximum(pooled, 0) @ model.weights + model.biases
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _train(texts: pa.Array, labels: Sequence[str]) -> LanguageModel:
    """Minimize cross-entropy on random windows, truncating half of them to simulate short texts."""
    rng = np.random.default_rng(0)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    shapes = [(width, _PADDING + 1, FILTERS_PER_WIDTH) for width in FILTER_WIDTHS]
    model = LanguageModel(
        list(languages),
        [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes],
        rng.normal(0, 0.1, (len(shapes) * FILTERS_PER_WIDTH, len(languages))),
        np.zeros(len(languages)),
    )
    if len(languages) < 2:
        return model

    data, offsets = byte_view(pc.utf8_lower(texts))
    padded = np.append(data.astype(np.int16), np.int16(_PADDING))
    sizes = np.diff(offsets)
    optimizer = Adam([*model.banks, model.weights, model.biases], 0.03, _TRAINING_STEPS)
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(sizes), size=_WINDOWS_PER_STEP)
        max_lengths = rng.integers(4, 2 * WINDOW_BYTES, len(batch)).clip(
            max=WINDOW_BYTES
        )
        lengths = np.minimum(max_lengths, sizes[batch])
        starts = offsets[batch] + rng.integers(sizes[batch] - lengths + 1)
        optimizer.descend(
            _compute_gradients(
                model, _extract_windows(padded, starts, lengths), targets[batch]
            )
        )
    return model


def _compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Backpropagate the loss. Max pooling passes gradient only to the bytes at each argmax."""
    feature_maps = [_convolve(bank, windows) for bank in model.banks]
    pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
    example_idx = np.arange(len(targets))
    logit_grad = _softmax(model, pooled)
    logit_grad[example_idx, targets] -= 1
    logit_grad /= len(targets)

    pooled_grads = np.hsplit(
        (logit_grad @ model.weights.T) * (pooled > 0), len(model.banks)
    )
    bank_grads = [np.zeros(bank.shape) for bank in model.banks]
    for bank_grad, feature_map, pooled_grad in zip(
        bank_grads, feature_maps, pooled_grads
    ):
        max_positions = feature_map.argmax(axis=0)
        for shift, tap_grad in enumerate(bank_grad):
            input_bytes = windows[max_positions + shift, example_idx[:, None]]
            np.add.at(
                tap_grad, (input_bytes, np.arange(FILTERS_PER_WIDTH)), pooled_grad
            )
    return [*bank_grads, np.maximum(pooled, 0).T @ logit_grad, logit_grad.sum(axis=0)]
