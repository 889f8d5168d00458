"""Select anchored suffixes of word sequences and find their repeats with a suffix tree.

Each suffix has a variable-length prefix: the shortest one that is not hot (too frequent). The
anchor of a window is its minimizer: the suffix with the lowest prefix fingerprint among those
whose prefix lies inside the window. This depends only on the window's words, so identical windows
have anchors with the same prefix at the same offset. Adjacent windows usually share an anchor, so
a tree of only the anchors is a tenth of the size and still contains every repeat, as in sparse
suffix trees.
"""

from collections.abc import Iterator

import numpy as np

from vaxtally.llm.batches import concatenate_ranges, run_start_mask
from vaxtally.llm.fingerprints import Words, extend, mix64

_SLOTS_PER_LENGTH = 1 << 24


def prefix_lengths(window: int) -> list[int]:
    """Return the possible prefix lengths: 2, 4, 8 and so on, ending with the window size."""
    return [*(1 << power for power in range(1, (window - 1).bit_length())), window]


def prefix_bitmap_size(window: int) -> int:
    """Return the size in bits of the hot prefix bitmap, which is independent of corpus size."""
    return _SLOTS_PER_LENGTH * len(prefix_lengths(window))


def prefixes(words: Words, window: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each prefix length with every suffix's prefix fingerprint and bitmap slot."""
    fingerprints = words.fingerprints()
    prev_length = 1
    for level, length in enumerate(prefix_lengths(window)):
        fingerprints = extend(fingerprints, np.roll(fingerprints, prev_length - length))
        slots = (fingerprints & (_SLOTS_PER_LENGTH - 1)).view(
            np.int64
        ) + level * _SLOTS_PER_LENGTH
        prev_length = length
        yield length, fingerprints, slots


def find_anchored_segments(
    words: Words, window: int, hot_bitmap: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the start, anchor, end and prefix hash of each run of windows sharing an anchor."""
    starts = concatenate_ranges(
        words.offsets[:-1], np.maximum(words.counts() - window + 1, 0)
    )
    if not len(starts):
        return starts, starts, starts, starts.astype(np.uint64)

    to_extend = np.arange(len(words.strings))
    prefix_hashes = np.zeros(len(to_extend), np.uint64)
    lengths = np.zeros(len(to_extend), np.int32)
    for length, fingerprints, slots in prefixes(words, window):
        prefix_hashes[to_extend], lengths[to_extend], slots = (
            fingerprints[to_extend],
            length,
            slots[to_extend],
        )
        to_extend = to_extend[hot_bitmap[slots >> 3] >> (slots & 7) & 1 == 1]
        if not len(to_extend):
            break

    # Pack the offset into the low bits, so one minimum finds the anchor and breaks ties leftwards.
    offset_bits = window.bit_length()
    n_positions = starts[-1] + 1
    priority = mix64(prefix_hashes) >> offset_bits << offset_bits
    min_priority = priority[:n_positions].copy()
    for offset in range(1, window):
        fits_window = lengths[offset : offset + n_positions] <= window - offset
        np.minimum(
            min_priority,
            priority[offset : offset + n_positions] | offset,
            out=min_priority,
            where=fits_window,
        )
    anchors = starts + (min_priority[starts] & ((1 << offset_bits) - 1)).astype(
        np.int64
    )

    first = np.flatnonzero(run_start_mask(anchors))
    last = np.append(first[1:], len(anchors)) - 1
    return (
        starts[first],
        anchors[first],
        starts[last] + window,
        prefix_hashes[anchors[first]],
    )


def find_repeated_windows(
    segments: Words, left_lengths: np.ndarray, ranks: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of repeated windows, indexed by segment and start offset before the anchor.

    ``left_lengths`` is the number of words before each segment's anchor. Two anchors lie in
    identical windows if they are leaves under an internal node deep enough to cover the rest of
    the window, and their preceding words also match. All such leaves are repeats, except those
    with the lowest rank.
    """
    symbols = segments.numbers()
    anchors = segments.offsets[:-1] + left_lengths
    root = np.zeros(len(anchors), np.int32)
    forward_nodes = _build_internal_nodes(
        symbols, anchors, 1, segments.counts() - left_lengths, root, window
    )
    subtrees = forward_nodes[prefix_lengths(window)[0]]
    backward_nodes = _build_internal_nodes(
        symbols, anchors - 1, -1, left_lengths, subtrees, window - 1
    )

    is_repeat = np.zeros((len(anchors), window), bool)
    for offset in range(window):
        right_nodes = forward_nodes[window - offset]
        left_nodes = backward_nodes[offset]
        leaves = np.flatnonzero((right_nodes >= 0) & (left_nodes >= 0))
        pairs = right_nodes[leaves].astype(np.int64) << 32 | left_nodes[leaves]
        unique_pairs, pair_ids = np.unique(pairs, return_inverse=True)
        min_ranks = np.full(len(unique_pairs), len(anchors))
        np.minimum.at(min_ranks, pair_ids, ranks[leaves])
        is_repeat[leaves, offset] = ranks[leaves] > min_ranks[pair_ids]
    return is_repeat


def _build_internal_nodes(
    symbols: np.ndarray,
    starts: np.ndarray,
    direction: int,
    lengths: np.ndarray,
    roots: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Build a tree top-down, one word per level, extending only leaves that still share a node.

    Return an array indexed by depth and leaf. Each entry is the node that the leaf shares with
    other leaves at that depth, or -1 once it no longer shares one.
    """
    nodes = np.full((depth + 1, len(starts)), -1, np.int32)
    nodes[0] = roots
    active_leaves = np.flatnonzero(roots >= 0)
    for level in range(depth):
        active_leaves = active_leaves[lengths[active_leaves] > level]
        next_symbols = symbols[starts[active_leaves] + direction * level]
        edges = nodes[level, active_leaves].astype(np.int64) << 32 | next_symbols
        _, children, sizes = np.unique(edges, return_inverse=True, return_counts=True)
        is_shared = sizes[children] > 1
        active_leaves = active_leaves[is_shared]
        nodes[level + 1, active_leaves] = children[is_shared]
    return nodes
