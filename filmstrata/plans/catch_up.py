"""Incremental load between full refreshes: merge new batches into silver and propagate them to the star schema."""

from pyspark.sql import DataFrame

from filmstrata.concurrency import run_concurrently
from filmstrata.incremental.ratings import merge_rating_updates, usable_updates
from filmstrata.incremental.star import add_new_genres, replace_titles
from filmstrata.incremental.titles import merge_title_changes
from filmstrata.sinks.partitions import Partition
from filmstrata.sinks.tables import Layer
from filmstrata.workspace import materialize


def catch_up(
    silver: Layer, gold: Layer, rating_updates: DataFrame, title_changes: DataFrame
) -> set[Partition]:
    """Apply typed rating updates and title changes, and return the rewritten partitions of ``fact_final``.

    Gold takes its values from the merged silver tables, not from the incoming batch, so batches can
    arrive in any order and an interrupted run is safe to rerun. The resulting titles and facts match
    a full gold load from silver, except that existing genre ids are preserved.

    The merge deduplicates titles and ratings in silver, so the first run after a full gold load also
    replaces any titles that are duplicated in the star schema.
    """
    ratings, titles, _, changed_ids = run_concurrently(
        silver.spark,
        [
            lambda: merge_rating_updates(silver, rating_updates),
            lambda: merge_title_changes(silver, title_changes),
            lambda: add_new_genres(gold, title_changes),
            lambda: _get_changed_ids(gold, rating_updates, title_changes),
        ],
    )
    changed_titles = materialize(
        titles.join(changed_ids, "tconst", "semi"), "changed_titles"
    )
    rewritten_partitions = replace_titles(gold, changed_ids, changed_titles, ratings)
    gold.note("fact_final", caught_up=True)
    return rewritten_partitions


def _get_changed_ids(
    gold: Layer, rating_updates: DataFrame, title_changes: DataFrame
) -> DataFrame:
    ids = (
        usable_updates(rating_updates)
        .select("tconst")
        .union(title_changes.select("tconst"))
    )
    if not gold.descriptor("fact_final").properties.get("caught_up"):
        for table, key_columns in [
            ("dim_titles", ["tconst"]),
            ("fact_title_related", ["tconst", "genre_id"]),
        ]:
            ids = ids.union(
                gold.read(table)
                .groupBy(*key_columns)
                .count()
                .where("count > 1")
                .select("tconst")
            )
    return materialize(ids.distinct(), "changed_ids")
