import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.llm.search import BlockIndex, quantise, find_top_k_matches
from tests.llm.corpus import with_clashing_columns
from tests.support import bag, create_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: dict, candidates: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        dot_products = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in candidates.items()
        }
        scores = {
            vec_id: min(max(score, -(2**63)), 2**63 - 1)
            for vec_id, score in dot_products.items()
            if vec_id != query_id
        }
        top_k_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k_ids, 1)
        ]
    return results


@pytest.mark.parametrize("limit", [2, 10**6, 4 * 10**9])
def test_top_k_matches_brute_force_with_ties_and_int64_overflow(spark, limit):
    vectors = dict(
        zip(
            range(-150, 150),
            np.random.default_rng(0).integers(-limit, limit, (300, 4)).tolist(),
        )
    )
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items()).repartition(3)
    result_df = find_top_k_matches(
        vectors_df.where("vec_id % 7 = 0"),
        vectors_df,
        5,
        block_size=8,
        segment_size=70,
        batch_size=16,
    )
    assert bag(result_df) == bag(
        brute_force(
            {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 7 == 0},
            vectors,
            5,
        )
    )


def test_prunes_blocks_that_cannot_reach_top_k():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-100, 100, (50, 16)), 32, axis=0) + rng.integers(
        -3, 3, (1600, 16)
    )
    index = BlockIndex(np.arange(1600), vectors, 32, 103)
    query_ids = np.arange(0, 1600, 100)
    actual = index.search(query_ids, vectors[query_ids], 5, skip_own=True)
    expected = brute_force(
        {vec_id: vectors[vec_id].tolist() for vec_id in query_ids},
        dict(enumerate(vectors.tolist())),
        5,
    )
    assert bag(zip(*actual.to_pydict().values())) == bag(
        (query, match, score) for query, _, match, score in expected
    )
    assert index.blocks_scored < 2 * len(query_ids)


def test_prunes_most_blocks_when_similar_vectors_have_non_contiguous_ids():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (16, 16))[
        rng.integers(0, 16, 4001)
    ] + rng.integers(-3, 3, (4001, 16))
    index = BlockIndex(np.arange(4001), vectors, 32, 103)
    query_ids = np.arange(0, 4001, 250)
    actual = index.search(query_ids, vectors[query_ids], 5, skip_own=True)
    expected = brute_force(
        {vec_id: vectors[vec_id].tolist() for vec_id in query_ids},
        dict(enumerate(vectors.tolist())),
        5,
    )
    assert bag(zip(*actual.to_pydict().values())) == bag(
        (query, match, score) for query, _, match, score in expected
    )
    assert index.blocks_scored < len(query_ids) * len(vectors) / 32 / 4


def test_quantise_returns_null_for_non_finite_vectors(spark):
    embeddings = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    result_df = create_df(spark, "embedding array<float>", embeddings).select(
        quantise(F.col("embedding"), 256)
    )
    assert bag(result_df) == bag([([128, -1],), ([],), *[(None,)] * 4])


def test_handles_edge_case_rows(spark):
    valid_vectors = {1: [3, 1], 2: [], 3: [-1], 4: [1] * 5000, 5: [2, 2]}
    ignored_rows = [(5, [2, 2]), (5, [1, 9]), (None, [9, 9]), (6, None), (7, [9, None])]
    vectors_df = with_clashing_columns(
        create_df(spark, VECTORS_SCHEMA, [*valid_vectors.items(), *ignored_rows])
    )
    assert bag(find_top_k_matches(vectors_df, vectors_df, 5)) == bag(
        brute_force(valid_vectors, valid_vectors, 5)
    )


def test_returns_no_rows_without_queries_or_eligible_candidates(spark):
    single_row_df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTORS_SCHEMA, [])
    for queries_df, candidates_df in [
        (empty_df, empty_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert find_top_k_matches(queries_df, candidates_df, 5).collect() == []
    assert bag(
        find_top_k_matches(single_row_df, single_row_df, 5, skip_own=False)
    ) == bag([(1, 1, 1, 1)])
