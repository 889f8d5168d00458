"""Marginalize over all segmentations of strings into vocabulary pieces, in log space.

A string's lattice has a node at each byte boundary and an edge for each piece that matches the
bytes between two nodes. The lattices of many strings are concatenated and processed as one batch.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vaxtally.llm.batches import byte_view, lengths_to_segment_ids, run_start_mask
from vaxtally.llm.vocabulary import Vocabulary


class Lattices(NamedTuple):
    """Segmentation lattices for a batch of strings.

    ``sources``, ``targets``, ``pieces`` and ``strings`` hold each edge's endpoints, piece id and
    string index. ``first`` and ``last`` hold each string's start and end node.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    strings: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each string's marginal log probability, with a column per model for 2-D input."""
        return self._forward(log_probabilities[self.pieces])[self.last]

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the strings by ``frequencies``."""
        weights = log_probabilities[self.pieces]
        forward = self._forward(weights)
        distance_to_end = self.last[self.strings] - self.sources
        backward = self._sweep(self.targets, self.sources, distance_to_end, weights)
        edge_scores = forward[self.sources] + weights + backward[self.targets]
        posteriors = np.exp(edge_scores - forward[self.last][self.strings])
        return np.bincount(
            self.pieces, posteriors * frequencies[self.strings], len(log_probabilities)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        distance_from_start = self.targets - self.first[self.strings]
        return self._sweep(self.sources, self.targets, distance_from_start, weights)

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log-sum-exp of the path weights into each node, one depth at a time."""
        log_sums = np.zeros((self.last.max(initial=0) + 1, *weights.shape[1:]))
        order = np.argsort(depths * len(log_sums) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        is_group_start = run_start_mask(targets)
        for start, stop in pairwise(
            [*np.flatnonzero(run_start_mask(depths[order])), len(order)]
        ):
            group_starts = np.flatnonzero(is_group_start[start:stop])
            incoming = log_sums[sources[start:stop]] + weights[start:stop]
            log_sums[targets[start + group_starts]] = np.logaddexp.reduceat(
                incoming, group_starts
            )
        return log_sums


class PieceTrie:
    """A byte-level trie of vocabulary pieces, stored as sorted arrays for vectorized traversal."""

    def __init__(self, vocabulary: Vocabulary):
        children, node_to_piece = {}, {}
        for piece_id, piece in vocabulary.text_pieces().items():
            node = 0
            for byte in piece:
                node = children.setdefault(node << 8 | byte, len(children) + 1)
            node_to_piece[node] = piece_id
        self.moves, self.nodes = np.array(sorted(children.items())).T.copy()
        self.pieces = np.array(
            [node_to_piece.get(node, -1) for node in self.nodes.tolist()]
        )
        self.byte_ids = np.array(vocabulary.byte_ids)

    def lattices(self, strings: pa.Array) -> Lattices:
        """Build the lattices by finding all matching pieces at every byte offset of the strings."""
        data, offsets = byte_view(strings)
        byte_to_string = lengths_to_segment_ids(np.diff(offsets))
        starts = np.arange(len(data))
        string_ends = offsets[byte_to_string + 1]
        edges = [(starts, starts + 1, self.byte_ids[data])]
        ends = starts
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            lookup_keys = nodes << 8 | data[ends]
            transitions = np.searchsorted(self.moves, lookup_keys).clip(
                max=len(self.moves) - 1
            )
            exists = self.moves[transitions] == lookup_keys
            starts = starts[exists]
            ends = ends[exists] + 1
            transitions = transitions[exists]
            is_terminal = self.pieces[transitions] >= 0
            edges.append(
                (
                    starts[is_terminal],
                    ends[is_terminal],
                    self.pieces[transitions[is_terminal]],
                )
            )
            has_next = ends < string_ends[starts]
            starts = starts[has_next]
            ends = ends[has_next]
            nodes = self.nodes[transitions[has_next]]

        starts, ends, pieces = map(np.concatenate, zip(*edges))
        edge_to_string = byte_to_string[starts]
        string_idx = np.arange(len(strings))
        first = offsets[:-1] + string_idx
        last = offsets[1:] + string_idx
        return Lattices(
            starts + edge_to_string,
            ends + edge_to_string,
            pieces,
            edge_to_string,
            first,
            last,
        )
