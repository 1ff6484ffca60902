"""Shared streaming utilities: checkpointing and an exactly-once event log.

Updates can arrive or be redelivered arbitrarily late and must still be processed, which rules out watermarks.
Without watermarks Spark's state store would grow unbounded, so the jobs keep their state in tables
partitioned by event week. A batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmstrata.functions.times import period_index
from filmstrata.operators.dedup import latest_per_key
from filmstrata.operators.joins import lookup_join, prefilter_by_keys
from filmstrata.sinks.partitions import PartitionedTable
from filmstrata.sinks.tables import Layer, cluster_by_columns
from filmstrata.workspace import scratch_scope

WEEK_COLUMN = "week"
BATCH_ID_COLUMN = "batch_id"
COMPACTED = "folded"
WEEK_LENGTH = timedelta(weeks=1)

_COMPACTION_INTERVAL = 100
# Up to this many weeks, each task may write one file per week; the next compaction merges them.
_MAX_UNCLUSTERED_WEEKS = 12


def get_week_number(timestamp: Column | str) -> Column:
    return period_index(timestamp, WEEK_LENGTH).cast("int")


def in_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add the two partition columns that ``compact_batches`` requires. ``COMPACTED`` must be the top-level partition."""
    return rows.withColumns(
        {
            COMPACTED: F.lit(int(batch_id < 0)),
            BATCH_ID_COLUMN: F.lit(batch_id).cast("long"),
        }
    )


def build_checkpointed_writer(
    stream: DataFrame, layer: Layer, job: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint alongside the layer's tables.

    It triggers every ``interval`` (e.g. ``"5 minutes"``), or if none is given, processes all available input and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", layer.path("_progress", job)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    layer: Layer,
    job: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent, as a restart may replay the last batch."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        build_checkpointed_writer(stream, layer, job, interval)
        .foreachBatch(process_with_cleanup)
        .start()
    )


@dataclass(frozen=True)
class LoggedBatch:
    """The state of an event log after appending a batch; ``weeks`` holds the weeks that received new events."""

    events: DataFrame
    batch_id: int
    weeks: frozenset[int]

    @property
    def new(self) -> DataFrame:
        return self.events.where(F.col(BATCH_ID_COLUMN) == self.batch_id)

    def in_weeks(self, weeks: Collection[int]) -> DataFrame:
        return self.events.where(F.col(WEEK_COLUMN).isin(sorted(weeks)))


@dataclass(frozen=True)
class EventLog:
    """A table of deduplicated stream events, partitioned by event week and batch ID."""

    layer: Layer
    table: str
    id_column: str
    time_column: str
    fold_every: int = _COMPACTION_INTERVAL

    def add(self, batch_df: DataFrame, batch_id: int) -> LoggedBatch:
        """Append the events not seen in an earlier batch. Replaying the last batch is idempotent."""
        events = in_batch(
            batch_df.withColumn(WEEK_COLUMN, get_week_number(self.time_column)),
            batch_id,
        )
        log = PartitionedTable.open_or_create(
            self.layer, self.table, events, [COMPACTED, WEEK_COLUMN, BATCH_ID_COLUMN]
        )
        compact_batches(log, batch_id, self.fold_every)
        weeks = [week for _, week, _ in log.partitions_of(events)]
        written_partitions = set()
        if weeks:
            new_events = events.dropDuplicates([self.id_column])
            if batch_id:
                # A redelivered event keeps its original timestamp, so only its own week can contain a duplicate.
                seen_ids = (
                    log.rows()
                    .where(
                        F.col(WEEK_COLUMN).isin(weeks)
                        & (F.col(BATCH_ID_COLUMN) < batch_id)
                    )
                    .select(self.id_column)
                )
                new_events = new_events.join(
                    prefilter_by_keys(seen_ids, events, self.id_column),
                    self.id_column,
                    "anti",
                )
            written_partitions = log.put(
                cluster_by_columns(new_events, [WEEK_COLUMN])
                if len(weeks) > _MAX_UNCLUSTERED_WEEKS
                else new_events
            )
        return LoggedBatch(
            log.rows().drop(COMPACTED),
            batch_id,
            frozenset(week for _, week, _ in written_partitions),
        )

    def rows(self) -> DataFrame:
        return self.layer.read(self.table).drop(COMPACTED, WEEK_COLUMN, BATCH_ID_COLUMN)


@dataclass(frozen=True)
class EventSnapshot:
    """A snapshot of the latest event per key before a horizon week, used to avoid scanning old log partitions.

    The horizon lags the batches by ``open_weeks`` and never moves backwards. Late events from before the
    horizon are still processed, by searching the old partitions for their keys only.
    """

    layer: Layer
    table: str
    key: Sequence[str]
    order: Sequence[str]
    open_weeks: int = 4

    def history(self, logged_batch: LoggedBatch) -> DataFrame:
        """Return all events from the batch's earliest week onwards, plus at least the latest prior event per key.

        The batch must contain new events.
        """
        events = logged_batch.events.drop(BATCH_ID_COLUMN)
        first_week = min(logged_batch.weeks)
        horizon = self._advance(events, first_week - self.open_weeks)
        is_before_horizon = F.col(WEEK_COLUMN) < horizon
        snapshot = self.layer.read(self.table)
        if first_week < horizon:
            late_events = logged_batch.new.drop(BATCH_ID_COLUMN).where(
                is_before_horizon
            )
            late_keys = late_events.select(*self.key).distinct()
            updated_snapshot = self.layer.append(
                self.table, latest_per_key(late_events, self.key, self.order)
            )
            late_key_history = lookup_join(
                events.where(is_before_horizon), late_keys, self.key, "semi"
            )
            snapshot = updated_snapshot.join(
                late_keys, list(self.key), "anti"
            ).unionByName(late_key_history)
        return events.where(~is_before_horizon).unionByName(snapshot)

    def _advance(self, events: DataFrame, horizon: int) -> int:
        earlier_events = events.where(F.col(WEEK_COLUMN) < horizon)
        if descriptor := self.layer.descriptor(self.table):
            if (stored_horizon := descriptor.properties["horizon"]) >= horizon:
                return stored_horizon
            earlier_events = earlier_events.where(
                F.col(WEEK_COLUMN) >= stored_horizon
            ).unionByName(self.layer.read(self.table))
        self.layer.write(
            self.table,
            latest_per_key(earlier_events, self.key, self.order),
            properties={"horizon": horizon},
        )
        return horizon


def compact_batches(
    table: PartitionedTable, batch_id: int, interval: int = _COMPACTION_INTERVAL
) -> None:
    """Compact the partitions of earlier batches every ``interval`` batches to limit partition growth.

    Compacted rows get a negative batch ID, which sorts before every real batch and is never compacted again.
    Uncompacted partitions share a parent directory, so a single statement can clear them all.
    """
    if not batch_id or batch_id % interval:
        return
    uncompacted_df = table.rows().where(F.col(BATCH_ID_COLUMN).between(0, batch_id - 1))
    if partitions := table.partitions_of(uncompacted_df):
        table.replace(partitions, in_batch(uncompacted_df, -batch_id))
