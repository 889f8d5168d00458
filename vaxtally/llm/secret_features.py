"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, or one punctuation mark. Its features are its shape, the
shape of its whitespace-delimited chunk, the neighbouring punctuation and words, and the file type.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vaxtally.llm.batches import byte_view, lengths_to_offsets, lengths_to_segment_ids

# Character class bit flags. Whitespace has no bit set.
_LOWER_HEX, _LOWER_OTHER, _UPPER, _DIGIT, _NON_ASCII, _MARK = (
    1 << bit for bit in range(6)
)
_CLASS_MEMBERS = {
    0: string.whitespace,
    _LOWER_HEX: string.ascii_lowercase[:6],
    _LOWER_OTHER: string.ascii_lowercase[6:],
    _UPPER: string.ascii_uppercase,
    _DIGIT: string.digits,
}
_LENGTH_BINS = (2, 4, 6, 9, 13, 17, 24, 32, 48)
_CLASS_SWITCH_BINS = (1, 2, 4, 8)

_WORD_BITS = 16
_TEMPLATE_SIZE = 1 << _WORD_BITS
_N_TEMPLATES = 13

N_FEATURES = _N_TEMPLATES * _TEMPLATE_SIZE


class Tokens(NamedTuple):
    """Byte ranges in the concatenated texts, token offsets per text, and features per template."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize non-null texts and extract features. Features never cross text boundaries."""
    data, byte_offsets = byte_view(texts)
    classes = _build_char_class_table()[data]
    in_word = (classes != 0) & (classes != _MARK)
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = in_word[1:] & in_word[:-1]
    continues_token[byte_offsets] = False
    starts = np.flatnonzero((classes != 0) & ~continues_token[:-1])
    ends = np.flatnonzero((classes != 0) & ~continues_token[1:]) + 1
    offsets = np.searchsorted(starts, byte_offsets)
    if not len(starts):
        return Tokens(starts, ends, offsets, np.zeros((_N_TEMPLATES, 0), np.intp))

    text_ids = lengths_to_segment_ids(np.diff(offsets))
    positions = np.arange(len(starts))
    lengths = ends - starts
    text_start = offsets[text_ids]
    text_end = offsets[text_ids + 1]
    continues_chunk = (starts == np.roll(ends, 1)) & (positions > text_start)

    # Random strings switch between lower case, upper case and digits far more often than words.
    coarse_classes = classes & (_UPPER | _DIGIT)
    is_switch = continues_token[:-1] & (coarse_classes != np.roll(coarse_classes, 1))
    n_switches = np.add.reduceat(is_switch, starts, dtype=np.int32)
    class_masks = np.bitwise_or.reduceat(classes, starts).astype(np.intp)
    is_punct = class_masks == _MARK

    chunk_starts = np.flatnonzero(~continues_chunk)
    chunk_shapes = _token_shapes(
        np.bitwise_or.reduceat(class_masks, chunk_starts),
        np.add.reduceat(lengths, chunk_starts),
        np.add.reduceat(n_switches, chunk_starts),
    )[np.cumsum(~continues_chunk) - 1]

    def take_within_text(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return values.take(indices, mode="clip") * (
            (indices >= text_start) & (indices < text_end)
        )

    prefix_hashes = _hash_token_prefixes(data, starts, lengths)
    coarse_shapes = (
        2 * np.where(is_punct, data[starts], 128 + class_masks + 64 * (lengths > 12))
        + continues_chunk
        + 2
    )
    prev_word = np.append(
        -1, np.maximum.accumulate(np.where(is_punct, -1, positions))[:-1]
    )
    second_prev_word = np.where(prev_word < 0, -1, prev_word[prev_word])
    shapes = _token_shapes(class_masks, lengths, n_switches)
    templates = [
        coarse_shapes,
        2 * shapes + continues_chunk,
        shapes // 64,
        2 * chunk_shapes + continues_chunk,
        2 * (chunk_shapes // 64) + is_punct,
        take_within_text(coarse_shapes, positions - 1),
        take_within_text(coarse_shapes, positions - 2),
        take_within_text(coarse_shapes, positions + 1),
        prefix_hashes,
        take_within_text(prefix_hashes, prev_word),
        take_within_text(prefix_hashes, second_prev_word),
        take_within_text(prefix_hashes, positions + 1),
        64 * _file_type_features(data, byte_offsets, is_punct, offsets)[text_ids]
        + class_masks,
    ]
    features = np.stack(templates)
    features += _TEMPLATE_SIZE * np.arange(_N_TEMPLATES)[:, None]
    return Tokens(starts, ends, offsets, features)


def _build_char_class_table() -> np.ndarray:
    table = np.repeat(np.array([_MARK, _NON_ASCII], np.uint8), 128)
    for bit, members in _CLASS_MEMBERS.items():
        table[list(members.encode())] = bit
    return table


def _token_shapes(
    class_masks: np.ndarray, lengths: np.ndarray, n_switches: np.ndarray
) -> np.ndarray:
    buckets = _bucketize(lengths, _LENGTH_BINS) * (
        len(_CLASS_SWITCH_BINS) + 1
    ) + _bucketize(n_switches, _CLASS_SWITCH_BINS)
    return 64 * buckets + class_masks


def _bucketize(values: np.ndarray, bins: tuple[int, ...]) -> np.ndarray:
    return np.digitize(np.arange(bins[-1] + 1), bins).take(values, mode="clip")


def _hash_token_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a short, case-insensitive hash of each token's first eight bytes."""
    padded = np.pad(data | 0x20, (0, 8))
    prefixes = np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
    unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    prefixes = prefixes << unused_bits >> unused_bits
    return (prefixes * np.uint64(0x9E3779B97F4A7C15) >> (64 - _WORD_BITS)).astype(
        np.intp
    )


def _file_type_features(
    data: np.ndarray,
    byte_offsets: np.ndarray,
    is_punct: np.ndarray,
    token_offsets: np.ndarray,
) -> np.ndarray:
    """Return three bit flags per text: short lines, frequent assignments, code-like punctuation."""

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), byte_offsets))

    n_lines = count_per_text(data == ord("\n")) + 1
    has_short_lines = np.diff(byte_offsets) < 50 * n_lines
    has_assignments = (n_lines > 2) & (
        2 * count_per_text((data == ord("=")) | (data == ord(":"))) > n_lines
    )
    is_code = 3 * np.diff(lengths_to_offsets(is_punct)[token_offsets]) > np.diff(
        token_offsets
    )
    return 4 * has_short_lines + 2 * has_assignments + is_code
