"""Streaming jobs that consume title changes."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.times import to_micros, micros_between, period_index
from filmstrata.incremental.titles import is_delete
from filmstrata.operators.joins import fan_out_join, lookup_join
from filmstrata.operators.stacking import union_by_name
from filmstrata.sinks.partitions import PartitionedTable
from filmstrata.sinks.tables import Layer
from filmstrata.sources.feeds import RATING_UPDATES
from filmstrata.streaming.batches import (
    BATCH_ID_COLUMN,
    COMPACTED,
    WEEK_COLUMN,
    WEEK_LENGTH,
    EventLog,
    compact_batches,
    in_batch,
    start_foreach_batch,
    get_week_number,
)
from filmstrata.streaming.ratings import update_log

SESSIONS = "title_edit_sessions"
RATINGS_AFTER_EDITS = "ratings_after_edits"

_CHANGE_COLUMNS = ("change_id", "tconst", "op", "changed_at")
_UPDATE_COLUMNS = ("update_id", "tconst", "exported_at", "numVotes")


def _change_log(layer: Layer, table: str) -> EventLog:
    return EventLog(layer, table, "change_id", "changed_at")


def _merge_session_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("tconst", group_key)
        .agg(
            F.min("first_changed_at").alias("first_changed_at"),
            F.max("last_changed_at").alias("last_changed_at"),
            F.sum("changes").alias("changes"),
            F.sum("deletes").alias("deletes"),
        )
        .select(*spans.columns)
    )


def start_edit_sessions(
    changes: DataFrame,
    gold: Layer,
    gap: timedelta = timedelta(minutes=30),
    interval: str | None = None,
) -> StreamingQuery:
    """Sessionize each title's changes, grouping consecutive changes that are at most ``gap`` apart.

    Changes in the same ``gap``-sized time bucket always share a session and are pre-aggregated before the
    shuffle, so even a hot title sends a task only one row per bucket. The buckets are then merged with
    their titles' stored sessions, which lets a late change bridge two sessions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        logged_batch = _change_log(gold, f"{SESSIONS}_log").add(
            batch_df.select(*_CHANGE_COLUMNS), batch_id
        )
        change_spans = logged_batch.new.select(
            "tconst",
            F.col("changed_at").alias("first_changed_at"),
            F.col("changed_at").alias("last_changed_at"),
            F.lit(1).alias("changes"),
            is_delete().cast("int").alias("deletes"),
        )
        bucket_spans = _merge_session_spans(
            change_spans, period_index("first_changed_at", gap)
        )
        week = get_week_number("last_changed_at")
        table = PartitionedTable.open_or_create(
            gold, SESSIONS, bucket_spans.withColumn(WEEK_COLUMN, week), [WEEK_COLUMN]
        )
        if not logged_batch.weeks or table.has_applied(batch_id):
            return
        candidate_sessions = table.rows().where(
            F.col(WEEK_COLUMN) >= min(logged_batch.weeks) - math.ceil(gap / WEEK_LENGTH)
        )
        affected_sessions = lookup_join(
            candidate_sessions,
            logged_batch.new.select("tconst").distinct(),
            "tconst",
            "semi",
        )
        window_micros = (
            micros_between("first_changed_at", "last_changed_at") + to_micros(gap)
        ).cast("decimal(18,0)")
        session_window = F.session_window(
            "first_changed_at", F.make_interval(secs=window_micros / 1_000_000)
        )
        sessions = _merge_session_spans(
            bucket_spans.unionByName(affected_sessions.drop(WEEK_COLUMN)),
            session_window,
        )
        table.revise(
            affected_sessions,
            sessions.withColumn(WEEK_COLUMN, week),
            ["tconst", "first_changed_at"],
            batch_id,
        )

    return start_foreach_batch(changes, gold, SESSIONS, process_batch, interval)


def start_ratings_after_edits(
    changes: DataFrame,
    updates: DataFrame,
    gold: Layer,
    within: timedelta = timedelta(hours=24),
    interval: str | None = None,
) -> StreamingQuery:
    """Join each change to the rating updates for its title that were exported less than ``within`` after it.

    Each pair is written by the batch in which its second side arrives. The join key is the title and
    time slot, so a change is compared only with nearby updates rather than the title's full history.
    """
    week_offsets = range(math.ceil(within / WEEK_LENGTH) + 1)

    def assign_change_slots(df: DataFrame) -> DataFrame:
        slot = period_index("changed_at", within)
        return df.select(
            *_CHANGE_COLUMNS, F.explode(F.array(slot, slot + 1)).alias("slot")
        )

    def assign_update_slots(df: DataFrame) -> DataFrame:
        return df.select(
            *_UPDATE_COLUMNS, period_index("exported_at", within).alias("slot")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_by_log = {
            _change_log(gold, f"{RATINGS_AFTER_EDITS}_changes"): batch_df.dropna(
                subset="change_id"
            ).select(*_CHANGE_COLUMNS),
            update_log(gold, f"{RATINGS_AFTER_EDITS}_updates"): batch_df.dropna(
                subset="update_id"
            ).select(*_UPDATE_COLUMNS),
        }
        logged_changes, logged_updates = run_concurrently(
            gold.spark,
            [partial(log.add, df, batch_id) for log, df in events_by_log.items()],
        )
        candidate_updates = logged_updates.in_weeks(
            {week + offset for week in logged_changes.weeks for offset in week_offsets}
        )
        candidate_changes = logged_changes.in_weeks(
            {week - offset for week in logged_updates.weeks for offset in week_offsets}
        )
        earlier_changes = candidate_changes.where(F.col(BATCH_ID_COLUMN) < batch_id)
        join_keys = ["tconst", "slot"]
        pairs = (
            fan_out_join(
                assign_update_slots(candidate_updates),
                assign_change_slots(logged_changes.new),
                join_keys,
            )
            .unionByName(
                fan_out_join(
                    assign_change_slots(earlier_changes),
                    assign_update_slots(logged_updates.new),
                    join_keys,
                )
            )
            .where(
                micros_between("changed_at", "exported_at").between(
                    0, to_micros(within) - 1
                )
            )
            .select(
                "change_id",
                "update_id",
                "tconst",
                "op",
                "changed_at",
                "exported_at",
                "numVotes",
            )
            .transform(in_batch, batch_id)
        )
        table = PartitionedTable.open_or_create(
            gold, RATINGS_AFTER_EDITS, pairs, [COMPACTED, BATCH_ID_COLUMN]
        )
        compact_batches(table, batch_id)
        table.put(pairs)

    combined_stream = union_by_name(
        [
            changes.select(*_CHANGE_COLUMNS),
            RATING_UPDATES.typed(updates).select(*_UPDATE_COLUMNS),
        ]
    )
    return start_foreach_batch(
        combined_stream, gold, RATINGS_AFTER_EDITS, process_batch, interval
    )
