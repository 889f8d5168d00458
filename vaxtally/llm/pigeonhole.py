"""Shingle sets and a partition-based filter for set similarity joins (Deng et al., 2015).

Sets are grouped into size bands, and each band hashes the shingle universe into segments. A set
is indexed under each of its segments, and under each segment with one shingle deleted. Similar
sets differ in at most H shingles. A probing set assigns each segment 0 (skip), 1 (match equal
segments) or 2 (also match those one shingle apart), for a total budget of H + 1. A set missed by
every probe must differ in more than H shingles, so any such allocation finds all matches, and a
low-cost one is chosen.
"""

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vaxtally.llm.batches import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concatenate_ranges,
    run_start_mask,
)
from vaxtally.llm.fingerprints import extend, mix64, split_words


class SimilarityConfig(NamedTuple):
    """The shingle width in ``words``, and the minimum Jaccard similarity in ``percent``."""

    words: int = 5
    percent: int = 75


class Sets(NamedTuple):
    """A collection of sets stored as a flat array of members with offsets."""

    members: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of members in each set."""
        return np.diff(self.offsets)

    def of(self, indices: np.ndarray) -> "Sets":
        """Return the sets at ``indices``, in the order given."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Sets(
            self.members[concatenate_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )


def fingerprint_sets(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as sorted fingerprints that are stable across tasks."""
    words = split_words(pc.ascii_lower(texts))
    return _build_shingles(words.fingerprints(), words.counts(), width, extend)


def exact_sets(texts: pa.Array, width: int) -> Sets:
    """Return each text's shingles as dictionary-encoded, collision-free integer ids."""

    def encode_pairs(heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return (
            pa.array(heads << 32 | tails)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )

    words = split_words(pc.ascii_lower(texts))
    return _build_shingles(
        words.numbers().astype(np.int64) + 1, words.counts(), width, encode_pairs
    )


def _build_shingles(
    tokens: np.ndarray, counts: np.ndarray, width: int, combine: Callable
) -> Sets:
    """Build shingle sets, zero-padding so a text of fewer than ``width`` words is one shingle."""
    padded_offsets = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(padded_offsets[-1], tokens.dtype)
    padded[concatenate_ranges(padded_offsets[:-1], counts)] = tokens
    ngrams = padded
    for shift in range(1, width):
        ngrams = combine(ngrams[:-1], padded[shift:])

    sizes = np.maximum(counts - width + 1, counts > 0)
    members = ngrams[concatenate_ranges(padded_offsets[:-1], sizes)]
    offsets = lengths_to_offsets(sizes)
    for start, stop in pairwise(offsets.tolist()):
        members[start:stop].sort()
    distinct_mask = run_start_mask(members, lengths_to_segment_ids(sizes))
    return Sets(members[distinct_mask], lengths_to_offsets(distinct_mask)[offsets])


class Signatures:
    """Index entries and candidate probes for a collection of non-empty sets.

    ``keys`` are the distinct signatures. Key k has two posting lists: list 2k for the sets that
    have it as a segment, and 2k + 1 for those that have it after one deletion. A set is indexed in
    its own band, and has one view (a set-band pair) for each band that could contain a match of
    equal or smaller size.
    """

    def __init__(self, sets: Sets, percent: int):
        sizes = sets.sizes()
        index_band = _size_band(sizes)
        min_band = _size_band(-(-percent * sizes // 100))
        self.view_set = lengths_to_segment_ids(index_band - min_band + 1)
        band = concatenate_ranges(min_band, index_band - min_band + 1)
        size, max_size = sizes[self.view_set], 1 << band
        self.budget = (size + np.minimum(size, max_size)) * (100 - percent) // (
            100 + percent
        ) + 1

        # More than half the band's maximum budget, so assigning 2 to every segment covers it.
        segment_counts = max_size * (100 - percent) // percent * 3 // 4 + 1
        self.view_offsets = lengths_to_offsets(segment_counts)
        self.segment_view = lengths_to_segment_ids(segment_counts)
        self.is_indexed = (band == index_band[self.view_set])[self.segment_view]

        hashes = mix64(sets.of(self.view_set).members)
        member_view = lengths_to_segment_ids(size)
        local_segment = (hashes >> 32).astype(np.int64) * segment_counts[
            member_view
        ] >> 32
        self.member_segment = self.view_offsets[member_view] + local_segment
        segment_hashes = mix64(
            ~(
                band[self.segment_view] << 32
                | concatenate_ranges(0 * segment_counts, segment_counts)
            )
        )
        np.add.at(segment_hashes, self.member_segment, hashes)
        signatures = np.concatenate(
            [segment_hashes, segment_hashes[self.member_segment] - hashes]
        )

        self.keys, key_indices = np.unique(
            (signatures >> 2).view(np.int64), return_inverse=True
        )
        self.segment_list, self.deletion_list = np.split(
            2 * key_indices, [len(segment_hashes)]
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the posting list id and set index of each index entry."""
        segments = np.flatnonzero(self.is_indexed)
        members = np.flatnonzero(self.is_indexed[self.member_segment])
        list_ids = np.concatenate(
            [self.segment_list[segments], self.deletion_list[members] + 1]
        )
        return list_ids, self._sets_of(segments, self.member_segment[members])

    def list_lengths(self) -> np.ndarray:
        """Return the number of entries these sets contribute to each posting list."""
        return np.bincount(self.entries()[0], minlength=2 * len(self.keys))

    def probes(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Select probes greedily by list ``lengths`` and return their list ids and set indices."""
        n_segments = len(self.segment_list)
        first_cost = lengths[self.segment_list] - self.is_indexed
        deletion_cost = np.bincount(
            self.member_segment, lengths[self.deletion_list], n_segments
        )
        second_cost = lengths[self.segment_list + 1] + deletion_cost.astype(np.int64)

        # A segment's second step never sorts before its first. Each view selects its cheapest
        # steps, up to its budget.
        costs = np.concatenate([first_cost, np.maximum(first_cost, second_cost)])
        views = np.tile(self.segment_view, 2)
        order = np.argsort(views << 40 | costs.clip(max=2**40 - 1), kind="stable")
        selected = np.zeros(2 * n_segments, bool)
        selected[order[concatenate_ranges(2 * self.view_offsets[:-1], self.budget)]] = (
            True
        )

        exact, fuzzy = map(np.flatnonzero, np.split(selected, 2))
        members = np.flatnonzero(selected[n_segments + self.member_segment])
        list_ids = [
            self.segment_list[exact],
            self.segment_list[fuzzy] + 1,
            self.deletion_list[members],
        ]
        return np.concatenate(list_ids), self._sets_of(
            exact, fuzzy, self.member_segment[members]
        )

    def _sets_of(self, *segments: np.ndarray) -> np.ndarray:
        return self.view_set[self.segment_view[np.concatenate(segments)]]


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that ``2 ** (b - 1) < size <= 2 ** b``."""
    return np.searchsorted(1 << np.arange(32), sizes)


def cluster_similar_texts(texts: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    """Return a connected component label per text. Texts must contain words and fit in memory.

    Candidates are verified on their exact shingles. Pairs that are already connected are skipped,
    so a near-duplicate cluster costs far less than an all-pairs comparison.
    """
    sets = exact_sets(texts, similarity.words)
    percent = similarity.percent
    sizes = sets.sizes()
    signatures = Signatures(sets, percent)
    lengths = signatures.list_lengths()
    list_ids, indexed_sets = signatures.entries()
    inverted_index = Sets(
        indexed_sets[np.argsort(list_ids)], lengths_to_offsets(lengths)
    )
    list_ids, probe_sets = signatures.probes(lengths)
    probes_by_set = np.split(
        list_ids[np.argsort(probe_sets)], np.cumsum(np.bincount(probe_sets))[:-1]
    )

    labels = np.arange(len(sizes))
    in_query = np.zeros(sets.members.max() + 1, bool)
    rank = sizes * len(sizes) + labels
    for i, probed_lists in enumerate(probes_by_set):
        candidates = inverted_index.of(probed_lists).members
        candidates = np.unique(candidates[labels[candidates] != labels[i]])
        passes_size_filter = 100 * sizes[candidates] >= percent * sizes[i]
        candidates = candidates[passes_size_filter & (rank[candidates] < rank[i])]
        if not len(candidates):
            continue

        query = sets.members[sets.offsets[i] : sets.offsets[i + 1]]
        candidate_sets = sets.of(candidates)
        in_query[query] = True
        overlap = np.add.reduceat(
            in_query[candidate_sets.members],
            candidate_sets.offsets[:-1],
            dtype=np.int64,
        )
        in_query[query] = False
        matches = candidates[
            100 * overlap >= percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        labels[np.isin(labels, labels[matches])] = labels[i]
    return labels
