import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.llm.arrays import row_sums, iter_row_slices
from filmstrata.llm.words import Fingerprints, Words
from tests.llm.corpus import folded, words

TEXTS = st.lists(
    st.none() | st.text("aB \t\n\x0b\x0c\r\x00\x1c\xa0É😀", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_tokens_and_hashes_match_regex_tokenizer(texts, fold_case):
    actual = Words.of(
        pa.array(["skipped", *texts], pa.string())[1:], fold_case=fold_case
    )
    expected = [words(folded(text) if fold_case else text) for text in texts]
    all_tokens = [token for tokens in expected for token in tokens]
    assert actual.strings().to_pylist() == all_tokens
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(all_tokens, actual.hashes())))
        == len(set(all_tokens))
        == len(set(actual.hashes()))
    )


def test_fingerprint_is_order_sensitive_and_offset_independent():
    fingerprints = Fingerprints(Words.of(pa.array(["a b c a b b a"])).hashes())
    first, repeated, swapped = fingerprints.between(
        np.array([0, 3, 5]), np.array([2, 5, 7])
    )
    assert first == repeated != swapped


def test_row_slices_cover_all_rows_without_splitting_any():
    texts = pa.array(["x" * 5000, None, "", "y" * 100, "z" * 900, "w"])
    assert [
        text
        for rows in iter_row_slices(texts, 1000)
        for text in texts[rows].to_pylist()
    ] == texts.to_pylist()
    assert len(list(iter_row_slices(texts, 1000))) > 1
    assert not list(iter_row_slices(texts[:0]))


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]
