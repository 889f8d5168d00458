"""Encode text as SentencePiece ids using streaming Viterbi, and decode ids to text.

The ids are the most likely segmentation under the vocabulary's unigram scores. The SentencePiece
library decodes them to the same text. With a BPE vocabulary they may differ from the ids that its
merge rules would produce.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from vaxtally.llm.batches import (
    MEGABYTE,
    BoundedCache,
    with_arrow_columns,
    concatenate_lists,
    cache_per_worker,
)
from vaxtally.llm.corpus import text_or_empty
from vaxtally.llm.vocabulary import Vocabulary

# A piece boundary is stored as a list: its character offset, the score of the best path to it,
# a backpointer to the previous boundary on that path, and the ids between the two.
_POSITION, _SCORE, _PREVIOUS, _IDS = range(4)

# Scores are fixed-point millionths, so ties break the same way at any position in a text.
_UNITS_PER_NAT = 1_000_000
_LOG_ZERO = -float("inf")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the token ``ids`` of each full ``text``, and ``round_trip``: whether they decode to it.

    A null or empty text has no ids. Ties between paths go to the one with the longer last piece.
    All rows are preserved, including duplicates, and empty input returns no rows. Existing columns
    with the same name as an output column are overwritten.
    """
    get_codec = cache_per_worker(docs.sparkSession, _build_codec, *vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, pc.equal(get_codec().decode(ids), texts.cast(pa.binary()))]

    schema = "ids array<int>, round_trip boolean"
    return with_arrow_columns(
        docs, [text_or_empty()], encode_batch, schema, 2 * MEGABYTE
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing it if it exists.

    A null list decodes to null. Control ids and null ids are skipped. Out-of-vocabulary ids and
    byte pieces that do not form valid UTF-8 decode to U+FFFD.
    """
    get_codec = cache_per_worker(df.sparkSession, _build_codec, *vocabulary)
    ids = col("ids").cast("array<long>")
    decoded = with_arrow_columns(
        df, [ids], lambda id_lists: [get_codec().decode(id_lists)], "text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))


class Codec:
    """Encoder and decoder for one vocabulary, cached in each Python worker.

    Each trie node is ``[children, ids, score]``, with ids and score set only where a piece ends.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.spellings = pa.array([*vocabulary.spellings, "�".encode()], pa.binary())
        self.scores = (vocabulary.log_probabilities * _UNITS_PER_NAT).round().tolist()
        self.trie = {}
        for piece_id, piece in vocabulary.text_pieces().items():
            children = self.trie
            for character in piece.decode():
                node = children.setdefault(character, [{}, None, _LOG_ZERO])
                children = node[0]
            node[1:] = (piece_id,), self.scores[piece_id]
        self.memo = BoundedCache(self._encode_each)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as ids, reusing the cached segmentation of previously seen spans."""
        spans, offsets = self.vocabulary.stretches(texts)
        return concatenate_lists(self.memo(spans), offsets)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added by encoding."""
        ids = id_lists.values.fill_null(self.vocabulary.end_id).to_numpy()
        unknown_id = len(self.spellings) - 1
        pieces = self.spellings.take(ids.clip(-1, unknown_id) % (unknown_id + 1))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, pieces), b""
        )
        stripped = pc.binary_replace_slice(decoded, 0, 1, "")
        texts = pc.if_else(pc.starts_with(decoded, " "), stripped, decoded)
        return pc.if_else(id_lists.is_valid(), texts, None)

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield the ids of the best segmentation once later input can no longer change them.

        The window holds the start boundaries of active partial matches, and is bounded by the
        length of the longest piece. The best path must pass through one of them, so once their
        backpointers converge on a boundary, the ids up to it are final and can be emitted.
        """
        committed = latest = [0, 0.0, None, ()]
        window = [(self.trie, latest)]
        for position, character in enumerate(characters, 1):
            best_score = _LOG_ZERO
            previous = latest
            ids = None
            next_window = []
            for children, start in window:
                if node := children.get(character):
                    if (score := start[_SCORE] + node[2]) > best_score:
                        best_score, previous, ids = score, start, node[1]
                    if node[0]:
                        next_window.append((node[0], start))
            # The last node matches this character alone. If it has no piece, use byte fallback.
            if not (node and node[1]):
                byte_ids = tuple(
                    self.vocabulary.byte_ids[byte] for byte in character.encode()
                )
                if (
                    score := latest[_SCORE] + sum(self.scores[i] for i in byte_ids)
                ) > best_score:
                    best_score = score
                    previous = latest
                    ids = byte_ids

            latest = [position, best_score, previous, ids]
            next_window.append((self.trie, latest))
            window = next_window
            # Back off convergence checks exponentially while paths diverge, to keep time linear.
            lag = position - committed[_POSITION]
            if window[0][1] is not committed and (lag < 64 or lag & (lag - 1) == 0):
                ancestor = _find_convergence_point(window)
                if ancestor is not committed:
                    yield from _commit(ancestor)
                    committed = ancestor
        yield from _commit(latest)

    def _encode_each(self, spans: pa.Array) -> pa.Array:
        encoded = [list(self.stream(span)) for span in spans.to_pylist()]
        return pa.array(encoded, pa.list_(pa.int32()))


def _build_codec(*vocabulary) -> Codec:
    return Codec(Vocabulary(*vocabulary))


def _find_convergence_point(window: list[tuple[dict, list]]) -> list:
    """Return the lowest common ancestor of the window's boundaries along their backpointers."""
    ancestor = window[0][1]
    for _, boundary in window:
        while boundary is not ancestor:
            if boundary[_POSITION] > ancestor[_POSITION]:
                boundary = boundary[_PREVIOUS]
            else:
                ancestor = ancestor[_PREVIOUS]
    return ancestor


def _commit(end: list) -> list[int]:
    """Return the ids on the path to ``end``, and make that boundary the new root of all paths."""
    ids, boundary = [], end
    while boundary[_PREVIOUS]:
        ids += boundary[_IDS][::-1]
        boundary = boundary[_PREVIOUS]
    end[_PREVIOUS] = None
    return ids[::-1]
