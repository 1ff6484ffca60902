"""Change data capture (CDC) for titles. Each change is either a delete or a full-row upsert."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import present
from filmstrata.operators.dedup import latest_per_key, deduplicate_by_id
from filmstrata.operators.joins import lookup_join, prefilter_by_keys
from filmstrata.operators.ranking import SortedGroups
from filmstrata.operators.stacking import union_by_name
from filmstrata.sinks.keyed import KeyedTable, merge_into
from filmstrata.sinks.tables import Layer
from filmstrata.sources.feeds import TITLE_BASICS, Feed
from filmstrata.workspace import materialize

TITLES = TITLE_BASICS.table
DELETIONS = "title_deletions"
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("op").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, ["tconst"], CHANGE_ORDER)


def apply_changes(titles: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``changes`` and return the remaining titles, each with the timestamp and id of its latest change, if any."""
    columns = [*TITLE_BASICS.columns, *CHANGE_ORDER]
    return (
        get_latest_changes(union_by_name([titles, changes]).select(*columns, "op"))
        .where(~is_delete())
        .drop("op")
    )


def _with_null_change_columns(titles: DataFrame) -> DataFrame:
    return titles.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
    )


def store_titles(
    silver: Layer, titles: DataFrame, num_buckets: int | None = None
) -> KeyedTable:
    """Deduplicate ``titles`` by id and write them to silver as a keyed table for merges."""
    return KeyedTable.create(
        silver,
        TITLES,
        _with_null_change_columns(deduplicate_by_id(titles, "tconst")),
        "tconst",
        num_buckets,
    )


def merge_title_changes(silver: Layer, changes: DataFrame) -> DataFrame:
    """Merge inserts, updates and deletes into the silver titles table and return its rows.

    Deletes are kept as tombstones in a separate table, so an older update that arrives in a later
    batch does not restore a deleted title.
    """
    if not silver.has(TITLES):
        raise ValueError(f"there is no table {silver.sql_name(TITLES)}")
    tombstones = silver.append(
        DELETIONS,
        get_latest_changes(
            changes.where(is_delete()).select("tconst", "op", *CHANGE_ORDER)
        ),
    )
    tombstones = prefilter_by_keys(tombstones, changes, "tconst").join(
        changes.select("tconst").distinct(), "tconst", "semi"
    )
    merge_fn = partial(apply_changes, changes=union_by_name([changes, tombstones]))
    return merge_into(
        silver, TITLES, "tconst", changes, merge_fn, _with_null_change_columns
    ).rows()


def build_title_history(
    titles: DataFrame,
    changes: DataFrame,
    tracked_columns: Sequence[str] = ("titleType", "primaryTitle", "startYear"),
) -> DataFrame:
    """Build an SCD Type 2 history with one row per period in which a title existed with unchanged ``tracked_columns``.

    ``valid_from`` is null for versions from the initial snapshot, and ``valid_to`` is null for current versions.
    """
    state = F.col("state")
    changed_ids = changes.select("tconst", F.lit(True).alias("edited")).distinct()
    initial_states = titles.select("tconst", F.struct(*tracked_columns).alias("state"))
    initial_states = materialize(
        deduplicate_by_id(initial_states, "tconst").join(changed_ids, "tconst", "left"),
        "first_states",
    )
    new_states = changes.select(
        "tconst",
        *CHANGE_ORDER,
        F.when(~is_delete(), F.struct(*tracked_columns)).alias("state"),
    )
    new_states = latest_per_key(
        new_states, ["tconst", "changed_at"], ["change_id"]
    ).drop("change_id")
    periods = (
        SortedGroups.of(
            union_by_name([initial_states.where("edited").drop("edited"), new_states]),
            ["tconst"],
            ["changed_at"],
        )
        .with_columns(previous={"state_before": state})
        .where(~state.eqNullSafe(F.col("state_before")))
        .with_columns(
            following={"valid_to": F.col("changed_at")},
            running={"version": state.isNotNull().cast("int")},
        )
        .where(state.isNotNull())
    )
    # Most titles never change. They have a single open-ended version and can skip the sort.
    unchanged_titles = initial_states.where(F.col("edited").isNull()).withColumn(
        "version", F.lit(1)
    )
    return union_by_name([periods.rows, unchanged_titles]).select(
        "tconst",
        F.col("version").cast("int").alias("version_no"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def join_title_versions_as_of(
    events: DataFrame, history: DataFrame, time_column: str, event_id_column: str
) -> DataFrame:
    """As-of join each event to the title version valid at ``time_column``, with nulls if there is none.

    A range join would pair every event of a hot title with every version. Instead, version boundaries are
    unioned with the events into one timeline, adding the version number at ``valid_from`` and subtracting
    it at ``valid_to``. The running sum at each event is then its version number.
    """
    version = F.col("version_no")
    starts = history.select("tconst", "valid_from", version)
    ends = history.dropna(subset="valid_to").select("tconst", "valid_to", -version)
    boundaries = starts.union(ends).toDF("tconst", time_column, "step")
    # Boundary rows have a null event id, so they sort before events with the same timestamp.
    timeline = SortedGroups.of(
        union_by_name([events, boundaries]), ["tconst"], [time_column, event_id_column]
    )
    versioned_events = (
        timeline.with_columns(running={"version_no": F.zeroifnull("step")})
        .rows.where(F.col("step").isNull())
        .select(*events.columns, F.nullifzero(version).cast("int").alias("version_no"))
    )
    return lookup_join(
        versioned_events,
        history.drop("valid_from", "valid_to", "is_current"),
        ["tconst", "version_no"],
        "left",
    )


def diff_snapshots(
    old: DataFrame, new: DataFrame, feed: Feed = TITLE_BASICS
) -> DataFrame:
    """Return the ids added, removed or changed between two full snapshots of a feed, comparing values as strings."""
    key, *columns = feed.columns

    def normalize_snapshot(snapshot: DataFrame, alias: str) -> DataFrame:
        return deduplicate_by_id(
            snapshot.select(
                key, F.struct(*(present(c).alias(c) for c in columns)).alias(alias)
            ),
            key,
        )

    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = (
        F.when((change_type == "changed") & ~before[name].eqNullSafe(after[name]), name)
        for name in columns
    )
    return (
        normalize_snapshot(old, "before")
        .join(normalize_snapshot(new, "after"), key, "full")
        .where(~before.eqNullSafe(after))
        .select(
            key,
            change_type.alias("change_type"),
            F.array_compact(F.array(*changed_columns)).alias("changed_columns"),
        )
    )
