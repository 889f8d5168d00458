"""Load an existing SentencePiece vocabulary as a unigram model over its pieces."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from vaxtally.llm.batches import byte_view, strings_from_bytes

_SPACE_SYMBOL = "▁"
_RANK_OFFSET = 10


class Vocabulary(NamedTuple):
    """Each piece's text (with plain spaces) and natural log probability, indexed by piece id.

    ``byte_ids`` maps each byte value to its byte-fallback piece, so any text can be encoded.
    ``joinable`` flags the byte pairs that can occur within a single piece or character.
    """

    spellings: list[bytes]
    log_probabilities: np.ndarray
    byte_ids: list[int]
    end_id: int
    joinable: np.ndarray

    def text_pieces(self) -> dict[int, bytes]:
        """Return the pieces by id, excluding special and byte-fallback pieces."""
        byte_ids = set(self.byte_ids)
        return {
            i: piece
            for i, piece in enumerate(self.spellings)
            if piece and i not in byte_ids
        }

    def stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at boundaries no piece can span; return the chunks and per-text offsets.

        Every segmentation includes these boundaries, so the chunks can be tokenized independently.
        As in SentencePiece, a space is prepended to each non-empty text.
        """
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        data, text_offsets = byte_view(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return strings_from_bytes(data, offsets), np.searchsorted(offsets, text_offsets)


def load(path: str) -> Vocabulary:
    """Load a SentencePiece model, which must have byte fallback and must not normalize text.

    Unigram scores are already log probabilities and are used directly. BPE scores are only ranks,
    so probabilities are derived from them using Zipf's law. Neither model type scores the byte and
    EOS pieces, so they get the same probability as the rarest piece.
    """
    model = SentencePieceProcessor(model_file=path)
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    probe = "A\N{LATIN SMALL LIGATURE FI}  \n"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", _SPACE_SYMBOL)
    if not (
        preserves_text and all(map(model.is_byte, byte_ids)) and model.eos_id() >= 0
    ):
        raise ValueError(
            f"{path} must have byte fallback and an end piece, and not normalise"
        )

    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    normal_ids = [
        i for i in piece_ids if not any(is_special(i) for is_special in special_checks)
    ]
    scores = np.array([model.get_score(i) for i in normal_ids])
    if np.array_equal(scores, scores.round()):
        scores = -np.log(np.arange(len(normal_ids)) + _RANK_OFFSET)
    log_probs = np.full(len(piece_ids), -np.inf)
    log_probs[normal_ids] = scores
    log_probs[[*byte_ids, model.eos_id()]] = scores.min()

    pieces = [b""] * len(piece_ids)
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for value, i in enumerate(byte_ids):
        pieces[i] = bytes([value])
    for i in normal_ids:
        pieces[i] = piece = model.id_to_piece(i).replace(_SPACE_SYMBOL, " ").encode()
        joinable[list(piece[:-1]), list(piece[1:])] = True
    log_probs -= np.logaddexp.reduce(log_probs)
    return Vocabulary(pieces, log_probs, byte_ids, model.eos_id(), joinable.ravel())
