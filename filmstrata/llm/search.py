"""Exact top-k search by inner product, with block-max pruning (Mallia, Suel and Tonellotto 2024).

Candidates are ordered so that similar vectors are adjacent, then split into blocks. A block's per-component
minimum and maximum give an upper bound on the score of any vector in it. Each query visits the blocks in
descending order of that bound, scores them using the forward index, and stops once no remaining block
can beat its k-th result.

Each task searches one segment of blocks for one batch of queries, which bounds its memory use. The k results
per query and segment are merged with a top-k that Spark applies before the shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.arrays import flatten_lists, offsets_to_row_indices, concat_ranges
from filmstrata.operators.ranking import number_rows, top_per_group

_QUERIES_PER_STEP = 256
_POWER_ITERATIONS = 4
_INT64_INFO = np.iinfo(np.int64)


def quantise(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(
        is_finite, F.transform(embedding, lambda x: F.floor(scale * x.cast("double")))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_lists(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix


def _order_by_similarity(vectors: np.ndarray, block_size: int) -> np.ndarray:
    """Order vectors for tight block bounds by recursively bisecting along the principal axis at a block boundary."""
    if len(vectors) <= block_size:
        return np.arange(len(vectors))
    centred = vectors - vectors.mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        projections = np.einsum(
            "vd,d->v", centred, direction / (np.abs(direction).max() or 1)
        )
        direction = np.einsum("vd,v->d", centred, projections)
    halves = np.split(
        np.argsort(projections, kind="stable"),
        [math.ceil(len(vectors) / block_size) // 2 * block_size],
    )
    return np.concatenate(
        [half[_order_by_similarity(vectors[half], block_size)] for half in halves]
    )


class BlockIndex:
    """Block-max index of vectors. Each result is packed into an integer sort key: score first, then smaller id."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        block_size: int,
        max_query_magnitude: int,
    ):
        """``ids`` must be ascending. ``max_query_magnitude`` bounds query components and sets the integer width."""
        order = np.pad(
            _order_by_similarity(vectors, block_size),
            (0, -len(ids) % block_size),
            "edge",
        ).reshape(-1, block_size)
        self._ids = ids[order]
        self._tie_breaks = len(ids) - 1 - order
        self._id_of_tie_break = ids[::-1]
        self._is_padding = np.arange(order.size).reshape(order.shape) >= len(ids)
        max_abs_score = vectors.shape[1] * max_magnitude(vectors) * max_query_magnitude
        self._nothing = -(max_abs_score + 1) * self._ids.size
        self._wide = np.int64 if self._nothing > _INT64_INFO.min else object
        self._narrow = np.int32 if max_abs_score < 1 << 31 else self._wide
        self._forward = vectors.astype(self._narrow)[order]
        self._extremes = np.hstack(
            [self._forward.max(axis=1), self._forward.min(axis=1)]
        )
        self.blocks_scored = 0

    def _results(self, scores: np.ndarray, tie_breaks: np.ndarray) -> np.ndarray:
        return (
            scores.astype(self._wide).clip(_INT64_INFO.min, _INT64_INFO.max)
            * self._ids.size
            + tie_breaks
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own: bool
    ) -> pa.Table:
        queries = queries.astype(self._narrow)
        queries_by_sign = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        upper_bounds = self._results(
            np.einsum("qd,bd->qb", queries_by_sign, self._extremes),
            self._tie_breaks.max(axis=1),
        )
        top_k = np.full((len(queries), k), self._nothing, self._wide)
        active_idx = np.arange(len(queries))
        for next_blocks in np.argsort(upper_bounds, axis=1).T[::-1]:
            active_idx = active_idx[
                upper_bounds[active_idx, next_blocks[active_idx]] > top_k[active_idx, 0]
            ]
            if not len(active_idx):
                break
            blocks = next_blocks[active_idx]
            scores = np.einsum("qvd,qd->qv", self._forward[blocks], queries[active_idx])
            sort_keys = self._results(scores, self._tie_breaks[blocks])
            is_self_match = skip_own & (
                self._ids[blocks] == query_ids[active_idx, None]
            )
            sort_keys[is_self_match | self._is_padding[blocks]] = self._nothing
            top_k[active_idx] = np.sort(
                np.hstack([top_k[active_idx], sort_keys]), axis=1
            )[:, -k:]
            self.blocks_scored += len(blocks)
        query_idx, ranks = np.nonzero(top_k != self._nothing)
        match_keys = top_k[query_idx, ranks]
        match_ids = self._id_of_tie_break[
            (match_keys % self._ids.size).astype(np.int64)
        ]
        scores = (match_keys // self._ids.size).astype(np.int64)
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": match_ids, "score": scores}
        )


def max_magnitude(matrix: np.ndarray) -> int:
    return max(int(matrix.max()), -int(matrix.min()), 1)


def _search_tile(
    candidates: pa.Table, queries: pa.Table, k: int, block_size: int, skip_own: bool
) -> pa.Table:
    candidates = candidates.sort_by("vec_id")
    vectors = _to_matrix(candidates["vector"])
    query_vectors = _to_matrix(queries["vector"])
    query_ids = np.asarray(queries["vec_id"])
    common_dims = min(vectors.shape[1], query_vectors.shape[1])
    index = BlockIndex(
        np.asarray(candidates["vec_id"]),
        vectors[:, :common_dims],
        block_size,
        max_magnitude(query_vectors),
    )
    chunks = [
        slice(start, start + _QUERIES_PER_STEP)
        for start in range(0, len(query_vectors), _QUERIES_PER_STEP)
    ]
    return pa.concat_tables(
        index.search(query_ids[chunk], query_vectors[chunk, :common_dims], k, skip_own)
        for chunk in chunks
    )


def _partition_by_id_range(
    vectors: DataFrame, max_rows: int, partition_col: str
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated vectors to equal-sized id ranges of at most ``max_rows``; also return the range count."""
    valid_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    valid_df = (
        valid_df.where(F.forall("vector", F.isnotnull))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    numbered_df = number_rows(valid_df, ["vec_id"], partition_col, first=0)
    row_count = max(numbered_df.count(), 1)
    partition_count = math.ceil(row_count / max_rows)
    return (
        numbered_df.withColumn(
            partition_col,
            F.floor(F.col(partition_col) / math.ceil(row_count / partition_count)),
        ),
        partition_count,
    )


def find_top_k_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own: bool = True,
    block_size: int = 32,
    segment_size: int = 8192,
    batch_size: int = 4096,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and ``skip_own`` excludes
    candidates with the same id as the query. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter or empty vectors are zero-padded, and scores are
    clamped to the int64 range. Other columns are ignored, and empty input produces an empty result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, segment_count = _partition_by_id_range(
        candidates, segment_size, "segment"
    )
    queries, batch_count = _partition_by_id_range(queries, batch_size, "batch")

    def search(segment: pa.Table, batch: pa.Table) -> pa.Table:
        return (
            _search_tile(segment, batch, k, block_size, skip_own)
            if len(segment) and len(batch)
            else pa.table({})
        )

    def replicate_rows(df: DataFrame, column: str, count: int) -> DataFrame:
        return df.withColumn(
            column,
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))),
        )

    matches = (
        replicate_rows(candidates, "batch", batch_count)
        .groupBy("segment", "batch")
        .cogroup(
            replicate_rows(queries, "segment", segment_count).groupBy(
                "segment", "batch"
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    ranked = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("rnk").alias("rank"), "vec_id", "score")
