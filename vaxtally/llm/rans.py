"""A static range asymmetric numeral system (rANS) coder for token ids (Duda, 2013; Giesen, 2014).

Ids are split into blocks that share one frequency table and are otherwise independent. Within a
block, ``LANES`` interleaved coders write to one stream of 32-bit words. Their states at the start
of the block are stored as a checkpoint, so each block can be decoded on its own. Each step is
vectorized with NumPy across all lanes of all blocks. Numbers are stored little-endian.
"""

import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from vaxtally.llm.batches import lengths_to_offsets, lengths_to_segment_ids

LANES = 32
BLOCK_IDS = 1024 * LANES

_PRECISION = 20
_TOTAL = 1 << _PRECISION
_MIN_STATE = 1 << 31


class Block(NamedTuple):
    """An encoded block. ``crc32`` is the checksum of its ids as unsigned 32-bit integers."""

    n_ids: int
    checkpoint: bytes
    words: bytes
    crc32: int


class FrequencyTable(NamedTuple):
    """The distinct ids in ascending order and their frequencies, which sum to a power of two."""

    symbols: np.ndarray
    frequencies: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as delta-encoded symbols followed by frequencies, compressed with zlib."""
        deltas = np.diff(self.symbols, prepend=0)
        return zlib.compress(np.concatenate([deltas, self.frequencies]).astype("<u4"))


def read_table(serialized: bytes) -> FrequencyTable:
    """Deserialize a table written by :meth:`FrequencyTable.to_bytes`."""
    try:
        values = np.frombuffer(zlib.decompress(serialized), "<u4").astype(np.int64)
    except zlib.error as error:
        raise ValueError("A frequency table is damaged") from error
    deltas, frequencies = np.split(values, 2)
    return FrequencyTable(np.cumsum(deltas), frequencies)


def fit_table(ids: np.ndarray) -> FrequencyTable:
    """Build a table of frequencies proportional to the id counts, at least 1 per observed id."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if not 0 < len(symbols) <= _TOTAL:
        raise ValueError(f"A table needs between 1 and {_TOTAL} distinct ids")
    frequencies = 1 + counts[symbols] * (_TOTAL - len(symbols)) // len(ids)
    frequencies[frequencies.argmax()] += _TOTAL - frequencies.sum()
    return FrequencyTable(symbols, frequencies)


def encode(ids: np.ndarray, table: FrequencyTable) -> list[Block]:
    """Encode ids into blocks. Every id must be in the table."""
    # Pad the last block with a symbol of probability one, which leaves the states unchanged.
    pad_symbol = table.symbols[-1] + 1
    freq_by_id = np.full(pad_symbol + 1, _TOTAL)
    cum_freq_by_id = np.zeros(pad_symbol + 1, np.int64)
    freq_by_id[table.symbols] = table.frequencies
    cum_freq_by_id[table.symbols] = lengths_to_offsets(table.frequencies)[:-1]

    n_blocks = -(-len(ids) // BLOCK_IDS)
    n_steps = -(-min(len(ids), BLOCK_IDS) // LANES)
    padded_ids = np.full((n_blocks, n_steps, LANES), pad_symbol, np.int32)
    padded_ids.ravel()[: len(ids)] = ids
    words = np.empty(padded_ids.shape, "<u4")
    emitted = np.empty(padded_ids.shape, bool)
    states = np.full((n_blocks, LANES), _MIN_STATE)
    for step in reversed(range(n_steps)):
        symbols = padded_ids[:, step].astype(np.intp)
        frequencies = freq_by_id.take(symbols)
        emitted[:, step] = needs_renorm = states >> (63 - _PRECISION) >= frequencies
        words[:, step] = states
        states >>= 32 * needs_renorm
        states += states // frequencies * (_TOTAL - frequencies) + cum_freq_by_id.take(
            symbols
        )

    chunks = np.split(ids.astype("<u4"), range(BLOCK_IDS, len(ids), BLOCK_IDS))
    return [
        Block(
            len(chunk),
            state.astype("<i8").tobytes(),
            row[mask].tobytes(),
            zlib.crc32(chunk),
        )
        for chunk, state, row, mask in zip(chunks, states, words, emitted)
    ]


def decode(blocks: Sequence[Block], table: FrequencyTable) -> np.ndarray:
    """Decode one or more blocks and concatenate their ids. Raise ``ValueError`` on corruption."""
    if any(
        len(block.checkpoint) != 8 * LANES or len(block.words) % 4 for block in blocks
    ):
        raise ValueError("A block is damaged: it is cut short")
    slot_to_entry = lengths_to_segment_ids(table.frequencies).astype(
        np.min_scalar_type(len(table.symbols))
    )
    cum_freqs = lengths_to_offsets(table.frequencies)
    words = np.frombuffer(
        b"".join([*(block.words for block in blocks), bytes(4)]), "<u4"
    )
    cursors = lengths_to_offsets([len(block.words) // 4 for block in blocks])[:-1]
    states = np.array([np.frombuffer(block.checkpoint, "<i8") for block in blocks])

    n_steps = -(-min(max(block.n_ids for block in blocks), BLOCK_IDS) // LANES)
    padded_ids = np.empty((len(blocks), n_steps, LANES), "<u4")
    for step in range(n_steps):
        slots = states & (_TOTAL - 1)
        entries = slot_to_entry.take(slots).astype(np.intp)
        padded_ids[:, step] = table.symbols.take(entries)
        states = table.frequencies.take(entries) * (states >> _PRECISION)
        states += slots - cum_freqs.take(entries)

        # Renormalize: lanes below the minimum state read their block's next words, in lane order.
        renorm_lanes = np.flatnonzero(states < _MIN_STATE)
        n_read = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
        positions = np.repeat(cursors + n_read - np.cumsum(n_read), n_read) + np.arange(
            len(renorm_lanes)
        )
        states.put(
            renorm_lanes,
            states.take(renorm_lanes) << 32 | words.take(positions, mode="clip"),
        )
        cursors += n_read

    chunks = [row.ravel()[: block.n_ids] for row, block in zip(padded_ids, blocks)]
    if any(zlib.crc32(chunk) != block.crc32 for chunk, block in zip(chunks, blocks)):
        raise ValueError(
            "A block is damaged: it does not decode to the ids that were stored"
        )
    return np.concatenate(chunks)
