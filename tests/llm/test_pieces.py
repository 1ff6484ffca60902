import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from filmstrata.llm.arrays import flatten_binary, mix64
from filmstrata.llm.lattice import Segmenter
from filmstrata.llm.pieces import decode, encode
from filmstrata.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import bag, create_df

TEXTS = [
    "Hello world",
    "  two  spaces\r\n\tand ▁ marks ",
    "<s> <0x41> </s>",
    "日本語 𒀀 ﬁ e\u0301",
    "a" * 3000,
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def segmenter(vocabulary):
    return Segmenter(vocabulary, 0.2)


def sample_segmentations(
    segmenter: Segmenter, texts: list[str], seeds: np.ndarray
) -> list[tuple]:
    ids, offsets = segmenter.sample(
        *flatten_binary(pa.array(texts, pa.string())), mix64(seeds.astype(np.uint64))
    )
    return [tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])]


def enumerate_segmentations(text: bytes, piece_to_id: dict[bytes, int]) -> list[tuple]:
    prefixes = [
        text[:end] for end in range(1, len(text) + 1) if text[:end] in piece_to_id
    ]
    return [
        (piece_to_id[prefix], *suffix_ids)
        for prefix in prefixes
        for suffix_ids in enumerate_segmentations(text[len(prefix) :], piece_to_id)
    ] or [()]


def test_sampled_segmentations_follow_exact_distribution(vocabulary, segmenter):
    text, num_samples = " théing on it", 60_000
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.pieces)
        if np.isfinite(vocabulary.scores[piece_id])
    }
    paths = enumerate_segmentations(text.encode(), piece_to_id)
    weights = {path: math.exp(0.2 * vocabulary.scores[[*path]].sum()) for path in paths}
    observed = Counter(
        sample_segmentations(segmenter, [text] * num_samples, np.arange(num_samples))
    )
    assert len(weights) > 100 and set(observed) <= set(weights)
    for path, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[path] - expected) < 5 * math.sqrt(expected) + 3
    assert sample_segmentations(Segmenter(vocabulary, 500), [text], np.arange(1)) == [
        max(weights, key=weights.get)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_segmentation_is_lossless_and_independent_of_batch(
    vocabulary, segmenter, texts
):
    batch_ids = sample_segmentations(segmenter, texts, np.arange(len(texts)))
    assert [
        b"".join(vocabulary.pieces[piece_id] for piece_id in ids).decode()
        for ids in batch_ids
    ] == texts
    assert batch_ids[-1:] == sample_segmentations(
        segmenter, texts[-1:], np.arange(len(texts))[-1:]
    )


def test_decode_matches_sentencepiece(spark, vocabulary):
    model = SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    for row in decode(
        encode(documents(spark, TEXTS), vocabulary), vocabulary
    ).collect():
        assert row.decoded == row.text == model.decode(row.piece_ids)


def test_sampling_depends_only_on_key_and_seed(spark, vocabulary):
    duplicates_df = documents(
        spark, ["internationalisation of the unremarkable " * 5] * 12
    )
    baseline = bag(encode(duplicates_df, vocabulary, alpha=0.1))
    assert len({ids for _, _, ids in baseline}) == 12
    assert baseline == bag(encode(duplicates_df.repartition(5), vocabulary, alpha=0.1))
    assert not baseline & bag(encode(duplicates_df, vocabulary, alpha=0.1, seed=1))


def test_handles_edge_case_rows(spark, vocabulary):
    rows = decode(
        encode(make_edge_case_documents(spark), vocabulary, verify=True), vocabulary
    ).collect()
    assert all(row.lossless for row in rows)
    assert bag((row.doc_id, row.decoded) for row in rows) == bag(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert {row.doc_id: row.piece_ids for row in rows if row.doc_id in (1, 2)} == {
        1: None,
        2: [],
    }
    assert len({tuple(row.piece_ids) for row in rows if row.doc_id == 5}) == 1
    assert {row.key for row in rows} == {"key"}


def test_decode_skips_special_null_and_out_of_range_ids(spark, vocabulary):
    ids_df = create_df(
        spark,
        "piece_ids array<int>",
        [([1, vocabulary.pieces.index(b" the"), None, -1, 10**6, 2],)],
    )
    assert decode(ids_df, vocabulary).first().decoded == "the"


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(encode(make_empty_documents(spark), vocabulary), vocabulary).collect()
        == []
    )
