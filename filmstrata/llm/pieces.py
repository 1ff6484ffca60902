"""SentencePiece encoding with sampled segmentations (subword regularisation, Kudo 2018), and lossless decoding.

Both map over Arrow batches without a shuffle. The vocabulary is serialised in the task closure.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.arrays import (
    to_binary_array,
    flatten_binary,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    iter_row_slices,
)
from filmstrata.llm.frames import coalesce_text
from filmstrata.llm.lattice import Segmenter
from filmstrata.llm.vocabulary import Vocabulary

_SPACE = ord(" ")


def _sample_piece_ids(
    segmenter: Segmenter, vocabulary: Vocabulary, texts: pa.Array, seeds: np.ndarray
) -> pa.Array:
    data, byte_offsets = flatten_binary(texts)
    if vocabulary.leading_space:
        is_non_empty = np.diff(byte_offsets) > 0
        data = np.insert(data, byte_offsets[:-1][is_non_empty], _SPACE)
        byte_offsets = byte_offsets + lengths_to_offsets(is_non_empty)
    return to_list_array(*segmenter.sample(data, byte_offsets, seeds))


def _decode_piece_ids(
    pieces: pa.Array, vocabulary: Vocabulary, id_lists: pa.Array
) -> pa.Array:
    ids, list_offsets = flatten_lists(id_lists)
    piece_indices = np.where(
        (ids >= 0) & (ids < len(pieces)), ids, len(pieces) - 1
    ).astype(np.int32, copy=False)
    data, byte_offsets = flatten_binary(pieces.take(piece_indices))
    byte_offsets = byte_offsets[list_offsets]
    if vocabulary.leading_space:
        has_space = (np.diff(byte_offsets) > 0) & (
            np.append(data, np.uint8(0))[byte_offsets[:-1]] == _SPACE
        )
        data = np.delete(data, byte_offsets[:-1][has_space])
        byte_offsets = byte_offsets - lengths_to_offsets(has_space)
    return to_binary_array(data, byte_offsets)


def _piece_texts(vocabulary: Vocabulary) -> pa.Array:
    """Return the piece bytes indexed by id, with a trailing empty entry for out-of-vocabulary ids."""
    return pa.array([*vocabulary.pieces, b""], pa.large_binary())


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    alpha: float = 0.5,
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add a ``piece_ids`` column by sampling one of all possible segmentations of ``text``.

    A segmentation's weight is the product of its piece probabilities to the power ``alpha``: 0 samples uniformly,
    and a large value gives the most likely one. Sampling depends only on ``seed``, the ``key`` columns and the
    text, so reruns and task retries are deterministic. Change the seed to get new segmentations for each epoch.

    Text is not normalised or truncated, and unknown characters fall back to byte pieces, so ``decode`` restores
    every text. With ``verify``, each task runs a round-trip check and records the result in a ``lossless`` column.

    Null text gives null, and empty text gives an empty array. Null keys are valid, and duplicate rows get the
    same ids. Existing columns are preserved unless an output column has the same name. Empty input gives empty output.
    """

    @F.arrow_udf("piece_ids array<int>, lossless boolean")
    def encode_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary, alpha)
        pieces = _piece_texts(vocabulary)
        for texts, seeds in batches:
            for rows in iter_row_slices(texts):
                ids = _sample_piece_ids(
                    segmenter,
                    vocabulary,
                    texts[rows],
                    np.asarray(seeds[rows]).view(np.uint64),
                )
                decoded = (
                    _decode_piece_ids(pieces, vocabulary, ids)
                    if verify
                    else pa.nulls(len(ids), pa.binary())
                )
                yield pa.StructArray.from_arrays(
                    [ids, pc.equal(decoded, texts[rows])], ["piece_ids", "lossless"]
                )

    encoded = encode_batches(
        coalesce_text("text").cast("binary"), F.xxhash64(F.lit(seed), *key)
    )
    output_cols = {"piece_ids": F.when(F.col("text").isNotNull(), encoded["piece_ids"])}
    return documents.withColumns(
        output_cols | {"lossless": encoded["lossless"]} if verify else output_cols
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null array gives null. Control ids, null ids and out-of-vocabulary ids decode to the empty string.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _piece_texts(vocabulary)
        return (
            _decode_piece_ids(pieces, vocabulary, id_lists[rows])
            for id_lists in batches
            for rows in iter_row_slices(id_lists)
        )

    return encoded.withColumn(
        "decoded",
        F.when(
            F.col("piece_ids").isNotNull(), decode_batches("piece_ids").cast("string")
        ),
    )
