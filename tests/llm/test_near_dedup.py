import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from filmstrata.llm import frames, hyperminhash, near_dedup
from filmstrata.llm.arrays import lengths_to_offsets
from filmstrata.llm.hyperminhash import ShingleSets
from filmstrata.llm.near_dedup import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    edited,
    folded,
    make_empty_documents,
    make_edge_case_documents,
    random_words,
    words,
)
from tests.support import bag


def shingles(text: str | None) -> set[tuple]:
    tokens = words(folded(text))
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force(texts: dict[int, str | None], threshold: str) -> list[tuple]:
    shingle_sets, component = {
        doc_id: shingles(text) for doc_id, text in texts.items()
    }, dict(zip(texts, texts))
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        if (overlap := len(left_set & right_set)) and overlap >= Fraction(threshold) * (
            len(left_set) + len(right_set) - overlap
        ):
            merged_roots = {component[left_id], component[right_id]}
            component = {
                doc_id: min(merged_roots) if root in merged_roots else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    ]


def generate_near_duplicates(rng: random.Random) -> list[str]:
    """Generate many variants above and below the threshold, a chain of successive edits, exact duplicates and short texts."""
    base_words = random_words(rng, 150)
    edit_chain = [random_words(rng, 100)]
    while len(edit_chain) < 25:
        edit_chain.append(edited(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(edited(rng, base_words, rng.choice([1, 1, 2, 3])) for _ in range(120)),
        *[base_words[:70]] * 40,
    ]
    texts += [random_words(rng, 30) for _ in range(20)] + [
        ["Two", "words"],
        ["two", "WORDS"],
        ["two"],
        [],
        [],
    ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


def test_components_match_brute_force(spark):
    texts = generate_near_duplicates(random.Random(1))
    result_df = group_near_duplicates(documents(spark, texts), similarity=0.85)
    assert bag(result_df) == bag(brute_force(dict(enumerate(texts)), "0.85"))


def test_components_are_preserved_when_buckets_span_multiple_blocks_and_passes(
    spark, large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_BLOCK_NODES", 4)
    monkeypatch.setattr(near_dedup, "_FIRST_VISITORS", 5)
    texts = generate_near_duplicates(random.Random(2))
    result_df = group_near_duplicates(documents(spark, texts), similarity=0.85)
    assert bag(result_df) == bag(brute_force(dict(enumerate(texts)), "0.85"))


def test_groups_large_cluster_with_few_tile_rows(spark, monkeypatch):
    rng = random.Random(5)
    original_tiles = near_dedup._tiles
    row_counts = []
    base_words = random_words(rng, 150)
    texts = [" ".join(edited(rng, base_words, 1 + i % 3)) for i in range(4000)]

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_dedup, "_tiles", spy_on_tiles)
    assert group_near_duplicates(documents(spark, texts)).where("kept").count() == 1
    assert sum(row_counts) < 10 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = random_words(random.Random(3), 104)
    below_threshold = random_words(random.Random(4), 104)
    texts = [
        " ".join(text)
        for text in (
            at_threshold,
            at_threshold[:84],
            below_threshold,
            below_threshold[:83],
        )
    ]
    assert bag(drop_near_duplicates(documents(spark, texts)).select("doc_id")) == bag(
        [(0,), (2,), (3,)]
    )


@pytest.mark.parametrize("filter_words", [1, 1000])
def test_bloom_filter_split_preserves_rows_even_when_saturated(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(frames, "_MAX_FILTER_WORDS", filter_words)
    keys_df = spark.range(0, 5000, 10)
    candidates, non_matches = map(
        bag, frames.split_by_bloom_filter(spark.range(5000), keys_df, "id")
    )
    assert (
        candidates + non_matches == bag(spark.range(5000))
        and bag(keys_df) <= candidates
    )
    assert filter_words == 1 or len(candidates) < 700


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_pairs_near_threshold_share_lsh_band_and_pass_jaccard_prefilter(length):
    rng, num_pairs = random.Random(length), 300
    originals = [random_words(rng, length + 4) for _ in range(num_pairs)]
    texts = [
        " ".join(text[: 4 + size])
        for size in (length, round(0.84 * length))
        for text in originals
    ]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    registers = shingle_sets.registers()
    bands = hyperminhash.band_keys(registers, hyperminhash.band_width(0.8, 5e-6))
    estimates, used_registers = hyperminhash.estimate_jaccard(
        *np.split(registers, 2), *np.split(shingle_sets.sizes, 2)
    )
    assert (bands[:num_pairs] == bands[num_pairs:]).any(axis=1).all()
    assert not (bands[1:num_pairs] == bands[: num_pairs - 1]).any()
    assert estimates.mean() == pytest.approx(0.84, abs=0.015)
    assert hyperminhash.may_reach_threshold(estimates, used_registers, 0.8).all()


def test_expected_collisions_match_observed_for_disjoint_sets():
    num_sets, set_size = 400, 2000
    hashes = np.random.default_rng(0).integers(
        0, 1 << 64, num_sets * set_size, np.uint64
    )
    registers = ShingleSets(
        hashes, lengths_to_offsets(np.full(num_sets, set_size))
    ).registers()
    collisions = (
        (registers[: num_sets // 2, None] == registers[num_sets // 2 :])
        .sum(axis=2)
        .mean()
    )
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(*np.full((2, 1), set_size))[0], rel=0.1
    )


def test_handles_edge_case_rows(spark):
    texts_by_id = {
        doc_id: text for doc_id, text, *_ in EDGE_CASE_ROWS if doc_id is not None
    }
    assert bag(group_near_duplicates(make_edge_case_documents(spark))) == bag(
        [*brute_force(texts_by_id, "0.8"), (None, 3, None, True)]
    )
    assert bag(drop_near_duplicates(make_edge_case_documents(spark))) == bag(
        (*row, *CLASHING_COLUMNS) for row in EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_empty_documents(spark)).isEmpty()
