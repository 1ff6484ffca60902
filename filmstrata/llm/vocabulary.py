"""SentencePiece vocabulary represented as byte strings with log probabilities."""

import os
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE merge ranks to log probabilities using Zipf's law."""
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class Vocabulary:
    """``pieces[i]`` holds the bytes for token ID ``i`` (empty for control IDs). Only normal pieces have finite scores."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    leading_space: bool

    @classmethod
    def load(cls, model_file: str | None = None) -> "Vocabulary":
        """Load a model that supports byte fallback. Defaults to the 32k model in ``TOKENIZER_DIR``."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(
            model_file or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
        )
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]

        piece_bytes = {
            piece_id: model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            for piece_id in normal_ids
        }
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        scores = np.full(len(model), -np.inf)
        scores[normal_ids] = _log_probabilities(np.array(model.get_score(normal_ids)))
        leading_space = model.encode("a", out_type=str)[0].startswith(SPACE_MARK)
        return cls(
            [piece_bytes.get(piece_id, b"") for piece_id in range(len(model))],
            scores,
            np.array(byte_ids),
            leading_space,
        )
