"""Equi-joins that broadcast a side only when it is small, and otherwise salt hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never on the nullable side of an outer join. Joins against a deduplicated table meet neither
condition, so hot keys are detected up front and salted here. Salting only redistributes rows across
tasks: the result always matches the unsalted join.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from filmstrata.concurrency import run_concurrently
from filmstrata.operators.sizing import (
    SMALL_INPUT_TASKS,
    fits_broadcast,
    fits_one_task,
    estimate_input_bytes,
)
from filmstrata.session import get_shuffle_partitions
from filmstrata.sinks.tables import cluster_by_columns
from filmstrata.workspace import materialize

SALT_COLUMN = "_salt"

_RIGHT_SALT_COLUMN = "_right_salt"
_SALT_BUCKETS_PER_TASK = 4
_SAMPLE_BYTES_PER_SALT_BUCKET = 32 << 10
_DEFAULT_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20


def _normalise_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _get_sample_fraction(rows: DataFrame, num_buckets: int) -> float:
    """Return a fraction that samples about a thousand rows per salt bucket, regardless of input size."""
    size = estimate_input_bytes(rows)
    return (
        _DEFAULT_SAMPLE_FRACTION
        if size is None
        else min(1.0, num_buckets * _SAMPLE_BYTES_PER_SALT_BUCKET / max(size, 1))
    )


@dataclass(frozen=True)
class HotKeys:
    """Join key values that would overload a task, with the number of salt buckets for each."""

    key: StructType
    pieces: Mapping[tuple, int]

    @classmethod
    def find(cls, rows: DataFrame, on: str | Sequence[str]) -> "HotKeys":
        """Detect keys with more than a quarter of an average task's rows; there are at most four per task."""
        keys = rows.select(*_normalise_join_keys(on))
        max_hot_keys = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            rows.sparkSession
        )
        counts = (
            keys.sample(_get_sample_fraction(keys, max_hot_keys), seed=1)
            .select(F.struct("*").alias("key"))
            .rollup("key")
            .agg(F.count("*").alias("seen"))
            .where(F.col("seen") >= _MIN_SAMPLE_COUNT)
            .orderBy(F.desc("seen"), "key")
            .take(max_hot_keys + 1)
        )
        # The rollup's grand total sorts first.
        total = counts[0].seen if counts else 0
        bucket_size = max(total / max_hot_keys, _MIN_SAMPLE_COUNT)
        bucket_counts = {
            tuple(key): 2 ** math.ceil(math.log2(n / bucket_size))
            for key, n in counts[1:]
            if n > bucket_size
        }
        return cls(keys.schema, bucket_counts)

    def renamed(self, *names: str) -> "HotKeys":
        """Return the same hot keys with the key columns renamed to ``names``."""
        fields = [
            StructField(name, field.dataType)
            for name, field in zip(names, self.key, strict=True)
        ]
        return HotKeys(StructType(fields), self.pieces)

    @cached_property
    def piece_count(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot. A null key can be hot too.

        Bucket counts are powers of two, so a few set lookups suffice even with thousands of hot keys.
        """
        keys_by_bucket_count = defaultdict(list)
        for key_values, num_buckets in self.pieces.items():
            keys_by_bucket_count[num_buckets].append(
                F.struct(*map(F.lit, key_values)).cast(self.key)
            )
        key = F.struct(*self.key.names)
        return F.coalesce(
            *(
                F.when(key.isin(hot_keys), n)
                for n, hot_keys in keys_by_bucket_count.items()
            ),
            F.lit(1),
        )

    def scatter(self, rows: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row and its input partition, not on row order, so it is stable across
        task retries while still spreading duplicate rows across buckets.
        """
        num_buckets = self.piece_count
        salt = F.pmod(F.hash(*rows.columns, F.spark_partition_id()), num_buckets)
        return rows.withColumn(salt_column, F.when(num_buckets > 1, salt).otherwise(0))

    def replicate(self, rows: DataFrame, salt_column: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        salts = (
            F.explode(F.sequence(F.lit(0), self.piece_count - 1))
            if self.pieces
            else F.lit(0)
        )
        return rows.withColumn(salt_column, salts)

    @property
    def piece_key(self) -> list[str]:
        """The key columns, plus the salt column if any key is hot."""
        return [*self.key.names, SALT_COLUMN] if self.pieces else self.key.names

    def gather(
        self, rows: DataFrame, salt_by: str, num_partitions: int | None = None
    ) -> DataFrame:
        """Repartition by key, salting hot keys with a hash of the ``salt_by`` column.

        Aggregations that group by both the key and the salt need no further shuffle.
        """
        salt = F.pmod(F.hash(salt_by), self.piece_count) if self.pieces else F.lit(0)
        salted = rows.withColumn(SALT_COLUMN, salt)
        return (
            salted.repartition(num_partitions, *self.piece_key)
            if num_partitions
            else salted.repartition(*self.piece_key)
        )


def _resolve_hot_keys(
    rows: DataFrame, on: Sequence[str], skew: HotKeys | DataFrame | None
) -> HotKeys:
    return (
        skew
        if isinstance(skew, HotKeys)
        else HotKeys.find(rows if skew is None else skew, on)
    )


def prefilter_by_keys(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` ahead of a join with ``other``. Unmatched rows may remain.

    When only the keys are small enough to broadcast, a semi join drops unmatched rows during the scan,
    so a small batch never forces a shuffle of a large table.
    """
    keys = other.select(*_normalise_join_keys(on))
    if fits_broadcast(keys) and not fits_broadcast(rows):
        return rows.join(F.broadcast(keys.distinct()), on, "semi").select(*rows.columns)
    return rows


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew: HotKeys | DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` that has few rows per key (inner, left, semi or anti).

    ``skew`` avoids computing ``rows`` twice: pass its hot keys, or a cheaper DataFrame with the same skew.
    ``distinct`` deduplicates ``rows``, reusing the join's shuffle unless a key is hot.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    on = _normalise_join_keys(on)
    left = rows.distinct() if distinct else rows
    if fits_broadcast(lookup):
        return left.join(F.broadcast(lookup), on, how)
    hot_keys = _resolve_hot_keys(rows, on, skew)
    if hot_keys.pieces:
        return (
            hot_keys.scatter(left)
            .join(hot_keys.replicate(lookup), [*on, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )
    return (rows.repartition(*on).distinct() if distinct else rows).join(
        lookup, on, how
    )


def distinct_with_totals(
    rows: DataFrame, on: str | Sequence[str], **aggs: Column
) -> DataFrame:
    """Drop duplicates and rows with null keys, then add per-key aggregates over the remaining rows.

    Unless a key is hot, deduplication and aggregation share a single shuffle.
    """
    on = _normalise_join_keys(on)
    rows = rows.dropna(subset=on)
    hot_keys = HotKeys.find(rows, on)
    if hot_keys.pieces:
        rows = materialize(rows.distinct(), "distinct")
        key_totals = rows.groupBy(*on).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return lookup_join(rows, key_totals, on, skew=hot_keys).select(
            *rows.columns, *aggs
        )
    key_window = Window.partitionBy(*on)
    return (
        rows.repartition(*on)
        .distinct()
        .withColumns({name: agg.over(key_window) for name, agg in aggs.items()})
    )


def _join_salted(
    replicated: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join the replicated left side to the salted right side, both prepared with ``hot_keys``."""
    joined = replicated.join(
        right.withColumn("_matched", F.lit(True)), [*on, _RIGHT_SALT_COLUMN], how
    )
    # A key that is hot on the right always has matches, so drop unmatched rows from its empty salt buckets.
    return joined.where(F.col("_matched") | (hot_keys.piece_count == 1)).drop(
        "_matched", _RIGHT_SALT_COLUMN
    )


def _broadcast_fan_out(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    cluster_by: Sequence[str],
) -> DataFrame:
    """Broadcast join that repartitions ``left`` before the fan-out, replicating hot keys per salt bucket."""
    hot_keys = HotKeys.find(right, on)
    if not hot_keys.pieces and not cluster_by:
        return left.join(F.broadcast(right), on, how)
    replicated = hot_keys.replicate(left, _RIGHT_SALT_COLUMN)
    keys = [*(cluster_by or on), _RIGHT_SALT_COLUMN]
    partitioned = (
        replicated.repartition(SMALL_INPUT_TASKS, *keys)
        if fits_one_task(left)
        else cluster_by_columns(replicated, keys)
    )
    return _join_salted(
        partitioned,
        F.broadcast(hot_keys.scatter(right, _RIGHT_SALT_COLUMN)),
        on,
        how,
        hot_keys,
    )


def _shuffled_fan_out(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    skew: HotKeys | DataFrame | None,
) -> DataFrame:
    """Shuffle join that salts only hot keys, so all other keys can reuse an earlier join's shuffle."""
    skew_checks = [
        partial(_resolve_hot_keys, left, on, skew),
        partial(HotKeys.find, right, on),
    ]
    hot_left, hot_right = run_concurrently(left.sparkSession, skew_checks)
    if not hot_left.pieces and not hot_right.pieces:
        return left.join(right, on, how)
    is_hot = (hot_left.piece_count > 1) | (hot_right.piece_count > 1)
    salted_left = hot_right.replicate(
        hot_left.scatter(left.where(is_hot)), _RIGHT_SALT_COLUMN
    )
    salted_right = hot_right.scatter(
        hot_left.replicate(right.where(is_hot)), _RIGHT_SALT_COLUMN
    )
    hot_joined = _join_salted(
        salted_left, salted_right, [*on, SALT_COLUMN], how, hot_right
    ).drop(SALT_COLUMN)
    return (
        left.where(~is_hot).join(right.where(~is_hot), on, how).unionByName(hot_joined)
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    skew: HotKeys | DataFrame | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left join in which either side may be heavily skewed.

    ``skew`` describes ``left``. ``cluster_by`` optionally names columns of ``left`` to cluster the result by.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a fan-out cannot be joined as {how!r}")
    on = _normalise_join_keys(on)
    right = right.dropna(subset=on)
    if fits_broadcast(right):
        return _broadcast_fan_out(left, right, on, how, cluster_by)
    joined = _shuffled_fan_out(left, right, on, how, skew)
    return cluster_by_columns(joined, cluster_by) if cluster_by else joined
