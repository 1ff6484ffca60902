"""Row numbers, lag/lead values and running totals, without sorting a whole group in one task."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.session import get_shuffle_partitions
from filmstrata.workspace import ScratchTable

# monotonically_increasing_id stores the row's position within its partition in the low 33 bits.
_POSITION_BITS = 33
_RANGES_PER_TASK = 16


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked as ``rnk``.

    Spark keeps ``k`` rows per group in every map task, so a large group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order))
    return rows.withColumn("rnk", rank).where(F.col("rnk") <= k)


def _materialize_sort_positions(
    rows: DataFrame, order: Sequence[str], name: str, tiebreakers: Sequence[str] = ()
) -> ScratchTable:
    """Range-partition and sort the rows, adding an id that encodes each row's partition and position in it.

    The result is materialized because Spark resamples the range boundaries for every action.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(
        *order, *tiebreakers
    )
    return ScratchTable(
        sorted_rows.withColumn(name, F.monotonically_increasing_id()), "sorted"
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, first: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by ``order``, offsetting each partition by the row count before it."""
    sorted_rows = _materialize_sort_positions(rows, order, name).rows
    partition_id = F.shiftright(name, _POSITION_BITS).cast("int")
    is_single_partition = len(sorted_rows.inputFiles()) == 1
    sizes = (
        {}
        if is_single_partition
        else dict(sorted_rows.groupBy(partition_id).count().collect())
    )
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
        )
    )
    offset = (
        F.lit(first) if is_single_partition else F.get(F.lit(offsets), partition_id)
    )
    return sorted_rows.withColumn(name, offset + F.col(name) % (1 << _POSITION_BITS))


@dataclass(frozen=True)
class SortedGroups:
    """Window functions over groups of any size.

    Rows are sorted by (group, order) and split into equal-sized slices. A window runs within each
    slice, and the few groups that span a slice boundary carry values over from adjacent slices. The
    ``order`` columns sort ascending with nulls first and must uniquely identify a row within its group.

    Only a group that starts a slice can span a boundary. The number of these groups (``openers``) per
    shuffle task is fixed regardless of table size, so they and their carry-over values can be broadcast.
    """

    sliced: DataFrame
    openers: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        group_by: Sequence[str],
        order: Sequence[str],
        tiebreakers: Sequence[str] = (),
    ) -> "SortedGroups":
        """Sort and slice ``rows``. ``tiebreakers`` are extra sort columns too wide to sample for range boundaries."""
        sorted_table = _materialize_sort_positions(
            rows, [*group_by, *order], "_place", tiebreakers
        )
        position = F.col("_place")
        # One task accumulates totals across a group's slices, so the slice count should not exceed the slice size.
        num_slices = min(
            _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
            1 + math.isqrt(sorted_table.count),
        )
        slice_size = 1 + sorted_table.count // num_slices
        slice_start = position - position % (1 << _POSITION_BITS) % slice_size
        sliced = sorted_table.rows.withColumns(
            {"_slice": slice_start, "_group": F.struct(*group_by)}
        )
        return cls(sliced, sliced.where(position == F.col("_slice")).select("_group"))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_place", "_slice", "_group")

    def where(self, condition: Column) -> "SortedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_columns(
        self,
        *,
        running: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        following: Mapping[str, Column] | None = None,
    ) -> "SortedGroups":
        """Add inclusive running sums (``running``), lag values (``previous``) and lead values (``following``)."""
        running, previous, following = running or {}, previous or {}, following or {}
        slice_window = Window.partitionBy("_slice", "_group").orderBy("_place")
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # Wrap lag and lead values in a struct to distinguish a null value from a missing row.
        slice_results = self.sliced.withColumns(
            {name: F.sum(value).over(running_window) for name, value in running.items()}
            | {
                name: F.lag(_wrap_in_struct(value)).over(slice_window)
                for name, value in previous.items()
            }
            | {
                name: F.lead(_wrap_in_struct(value)).over(slice_window)
                for name, value in following.items()
            }
        )
        carry_over = F.col("_carried")
        merged = slice_results.join(
            self._carried(running, previous, following), ["_slice", "_group"], "left"
        ).withColumns(
            {
                name: F.col(name) + F.coalesce(carry_over[name], F.lit(0))
                for name in running
            }
            | {
                name: F.coalesce(name, carry_over[name])["value"]
                for name in [*previous, *following]
            }
        )
        return replace(self, sliced=merged.drop("_carried"))

    def _carried(
        self,
        running: Mapping[str, Column],
        previous: Mapping[str, Column],
        following: Mapping[str, Column],
    ) -> DataFrame:
        boundary_groups = self.sliced.join(F.broadcast(self.openers), "_group", "semi")
        slice_summaries = boundary_groups.groupBy("_slice", "_group").agg(
            *(F.sum(value).alias(name) for name, value in running.items()),
            *(
                F.max_by(_wrap_in_struct(value), "_place").alias(name)
                for name, value in previous.items()
            ),
            *(
                F.min_by(_wrap_in_struct(value), "_place").alias(name)
                for name, value in following.items()
            ),
        )
        group_window = Window.partitionBy("_group").orderBy("_slice")
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = F.struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in running),
            *(F.lag(name).over(group_window).alias(name) for name in previous),
            *(F.lead(name).over(group_window).alias(name) for name in following),
        )
        return F.broadcast(
            slice_summaries.select("_slice", "_group", carry_over.alias("_carried"))
        )


def _wrap_in_struct(value: Column) -> Column:
    return F.struct(value.alias("value"))


def add_group_row_numbers(
    rows: DataFrame, group_by: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each group from 1 by ``order``."""
    return (
        SortedGroups.of(rows, group_by, order)
        .with_columns(running={name: F.lit(1)})
        .rows
    )
