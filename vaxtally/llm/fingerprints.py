"""Split Arrow strings into words and compute 64-bit fingerprints of words and n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vaxtally.llm.batches import lengths_to_offsets

# The multipliers of the SplitMix64 generator, and the golden ratio as a 64-bit fraction.
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text i is ``strings[offsets[i]:offsets[i + 1]]``."""

    strings: pa.Array
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer ids, comparable only within this batch."""
        return self.strings.dictionary_encode().indices.to_numpy()

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        encoded = self.strings.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return hashes[encoded.indices.to_numpy()]

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words with a boolean mask, preserving text boundaries."""
        return Words(self.strings.filter(mask), lengths_to_offsets(mask)[self.offsets])

    def joined(self) -> pa.Array:
        """Join the words of each text with single spaces."""
        return pc.binary_join(pa.ListArray.from_arrays(self.offsets, self.strings), " ")


def split_words(texts: pa.Array) -> Words:
    """Split texts into words on ASCII whitespace. The texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words = Words(tokens.flatten(), tokens.offsets.to_numpy().astype(np.int64))
    non_empty = pc.binary_length(words.strings).to_numpy() > 0
    return words if non_empty.all() else words.where(non_empty)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every input bit affects every output bit."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def extend(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
    """Combine each head and tail fingerprint into a fingerprint of the concatenated sequence."""
    return mix64(heads) + tails
