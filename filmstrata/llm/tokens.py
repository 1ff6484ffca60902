"""Tokenize texts into blocks of hashed tokens: ASCII-lowercased words followed by one end token per text.

The end token also serves as the context for a text's first token, so each token is a context exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from filmstrata.llm.arrays import combine_hashes, batch_by_size, split_text_batches
from filmstrata.llm.words import Words

_BLOCK_TOKENS = 3 << 19
_END_TOKEN = 0


def _tokenise(rows: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    words = Words.of(rows["text"], fold_case=True)
    # take() copies the remaining columns so they do not keep the text buffers in memory.
    metadata = (
        rows.append_column("count", pa.array(words.counts + 1))
        .drop_columns("text")
        .take(np.arange(len(rows)))
    )
    return metadata, np.insert(words.hashes(), words.offsets[1:], _END_TOKEN)


def token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield ``(rows, tokens)`` blocks, with each row's ``text`` replaced by its token ``count``."""
    for block in batch_by_size(
        map(_tokenise, split_text_batches(batches)),
        lambda chunk: len(chunk[1]),
        _BLOCK_TOKENS,
    ):
        rows, tokens = zip(*block)
        yield pa.Table.from_batches(rows), np.concatenate(tokens)


def bigram_keys(tokens: np.ndarray) -> np.ndarray:
    return combine_hashes(np.roll(tokens, 1), tokens)
