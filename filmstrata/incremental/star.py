"""Apply title changes incrementally to the star schema between full gold loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.functions.values import distinct_items
from filmstrata.incremental.titles import is_delete, get_latest_changes
from filmstrata.layers.gold import (
    FACT_PARTITIONS,
    final_fact,
    is_outer,
    title_dimension,
    title_fact,
)
from filmstrata.operators.joins import prefilter_by_keys
from filmstrata.operators.ranking import number_rows
from filmstrata.sinks.keyed import merge_into, replacing
from filmstrata.sinks.partitions import Partition, PartitionedTable
from filmstrata.sinks.tables import Layer
from filmstrata.workspace import materialize


def append_dimension_items(
    gold: Layer, table: str, changes: DataFrame, list_column: str, item_column: str
) -> DataFrame:
    """Append new ``list_column`` items from ``changes`` to a dimension table and return the full table.

    Existing ids never change. New items get the next ids in order of arrival time, recorded in ``added_at``.
    """
    dimension = gold.read(table)
    id_column = f"{item_column}_id"
    new_items = (
        changes.select(
            F.explode(distinct_items(list_column)).alias(item_column), "landed_at"
        )
        .groupBy(item_column)
        .agg(F.min("landed_at").alias("added_at"))
        .join(dimension, item_column, "anti")
    )
    max_id = dimension.agg(F.max(id_column)).first()[0] or 0
    numbered = number_rows(
        new_items, ["added_at", item_column], id_column, first=max_id + 1
    )
    return gold.append(
        table, numbered.withColumn(id_column, F.col(id_column).cast("int"))
    )


def add_new_genres(gold: Layer, changes: DataFrame) -> DataFrame:
    return append_dimension_items(
        gold, "dim_genres", changes.where(~is_delete()), "genres", "genre"
    )


def _build_changed_title_fact(
    gold: Layer, changed_ids: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    ratings = prefilter_by_keys(ratings, changed_ids, "tconst")
    return materialize(
        title_fact(titles, ratings, gold.read("dim_genres"), outer=is_outer(gold)),
        "changed_genres",
    )


def _replace_final_fact(
    gold: Layer, changed_ids: DataFrame, titles: DataFrame, by_genre: DataFrame
) -> set[Partition]:
    """Rewrite only the old and new partitions of the changed titles, joining only those titles."""
    fact = PartitionedTable(gold, "fact_final")
    join_key = "people_known_for_title"
    links = prefilter_by_keys(
        gold.read("fact_people_related"), changed_ids.toDF(join_key), join_key
    )
    new_rows = final_fact(by_genre, links, title_dimension(titles))

    columns = ["tconst", *FACT_PARTITIONS]
    before = (
        prefilter_by_keys(fact.rows().select(*columns), changed_ids, "tconst")
        .distinct()
        .join(changed_ids, "tconst", "semi")
    )
    after = titles if is_outer(gold) else titles.where(F.array_size("genres") > 0)
    affected_partitions = fact.partitions_of(before.unionByName(after.select(*columns)))
    if affected_partitions:
        fact.replace_keys(affected_partitions, changed_ids, new_rows)
    return affected_partitions


def replace_titles(
    gold: Layer, changed_ids: DataFrame, titles: DataFrame, ratings: DataFrame
) -> set[Partition]:
    """Replace the rows for ``changed_ids`` in the title dimension, the title fact and the final fact.

    ``titles`` holds the changed titles that were not deleted. Their genres must already be in the genre dimension.
    Returns the rewritten partitions of the final fact.
    """
    by_genre = _build_changed_title_fact(gold, changed_ids, titles, ratings)

    def replace_rows(table: str, df: DataFrame) -> None:
        merge_into(
            gold, table, "tconst", changed_ids, replacing(changed_ids, "tconst", df)
        )

    # Update the final fact first: if the job is interrupted, the other two tables still show which titles it contained.
    rewritten_partitions = _replace_final_fact(gold, changed_ids, titles, by_genre)
    replacements = {
        "dim_titles": title_dimension(titles),
        "fact_title_related": by_genre,
    }
    run_concurrently(
        gold.spark,
        [partial(replace_rows, table, df) for table, df in replacements.items()],
    )
    return rewritten_partitions


def refresh_fact_partitions(
    gold: Layer, ratings: DataFrame, changes: DataFrame
) -> set[Partition]:
    """Apply each title's latest change to the final fact and return the rewritten partitions."""
    _, latest_changes = run_concurrently(
        gold.spark,
        [
            partial(add_new_genres, gold, changes),
            partial(materialize, get_latest_changes(changes), "changes"),
        ],
    )
    changed_ids = latest_changes.select("tconst")
    titles = latest_changes.where(~is_delete())
    return _replace_final_fact(
        gold,
        changed_ids,
        titles,
        _build_changed_title_fact(gold, changed_ids, titles, ratings),
    )
