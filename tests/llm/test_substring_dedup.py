import random
from collections import defaultdict

import numpy as np
import pytest

from filmstrata.llm.arrays import mix64, run_offsets
from filmstrata.llm.recompression import window_anchors
from filmstrata.llm.substring_dedup import remove_duplicate_substrings
from filmstrata.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    edited,
    make_empty_documents,
    make_edge_case_documents,
    random_words,
    words,
)
from tests.support import bag, get_query_plan


def brute_force(texts: dict[int, str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := tuple(tokens[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        results.append(
            (
                doc_id,
                len(tokens),
                len(removed_positions),
                [word for i, word in enumerate(tokens) if i not in removed_positions],
            )
        )
    return results


def collect_summary(deduplicated_df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in deduplicated_df.collect()
    ]


def generate_overlapping_texts(rng: random.Random) -> list[str]:
    """Generate shared passages of varying length, near duplicates, runs, periodic texts and texts with a two-word vocabulary."""
    source = random_words(rng, 300)
    texts = [source, source, ["a"] * 90, ["a", "b", "c"] * 40, ["b"] + ["a"] * 25]
    for _ in range(60):
        start = rng.randrange(260)
        texts.append(
            random_words(rng, rng.randrange(9))
            + source[start : start + rng.randint(15, 45)]
            + ["end"]
        )
        texts.append(random_words(rng, rng.randrange(400), vocabulary=2))
        texts.append(edited(rng, source[:120], 3))
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("alphabet", "window"), [(1, 20), (2, 6), (2, 14), (3, 9), (4, 20), (1000, 20)]
)
def test_identical_windows_have_same_anchor_regardless_of_position(
    monkeypatch, alphabet, window
):
    monkeypatch.setattr("filmstrata.llm.recompression._WINDOWS_PER_SECTION", 700)
    rng = np.random.default_rng(alphabet)
    source = rng.integers(0, alphabet, 3000)
    text = np.concatenate(
        [source[start : start + 40] for start in rng.integers(0, 2960, 1000)]
    )
    hashes = mix64(text.astype(np.uint64) + 1)
    anchors_by_window = defaultdict(set)
    for start, anchor in enumerate(window_anchors(hashes, window)[0]):
        anchors_by_window[text[start : start + window].tobytes()].add(anchor)
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_many_windows_share_an_anchor():
    hashes = mix64(np.arange(1, 50_000, dtype=np.uint64))
    assert len(run_offsets(window_anchors(hashes, 20)[1])) < len(hashes) / 6


@pytest.mark.parametrize("window", [1, 12, 20])
def test_removed_words_match_brute_force(spark, large, window):
    texts = generate_overlapping_texts(random.Random(window))
    deduplicated_df = remove_duplicate_substrings(
        materialize(documents(spark, texts), "documents"), window=window
    )
    assert bag(collect_summary(deduplicated_df)) == bag(
        brute_force(dict(enumerate(texts)), window)
    )
    assert "ReusedExchange" in get_query_plan(deduplicated_df) or window == 1


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\ty\na  b\nc\n\nz A b c\n", "é a b c"]
    rows = sorted(
        remove_duplicate_substrings(documents(spark, texts), window=3).collect()
    )
    assert [row.text for row in rows] == ["a b c", " x\ty\nz A b c\n", "é "]
    assert [[tuple(span) for span in row.removed] for row in rows] == [
        [],
        [(2, 5)],
        [(1, 4)],
    ]


def test_handles_edge_case_rows(spark):
    texts_by_id = {doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS}
    null_id_words = words(texts_by_id.pop(None))
    expected = [
        *brute_force(texts_by_id, 3),
        (None, len(null_id_words), 0, null_id_words),
    ]
    assert bag(
        collect_summary(
            remove_duplicate_substrings(make_edge_case_documents(spark), window=3)
        )
    ) == bag(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_empty_documents(spark)).isEmpty()
