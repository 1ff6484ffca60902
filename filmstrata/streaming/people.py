"""Maintain the people dimension, profession dimension and people fact table from the change stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata.concurrency import run_concurrently
from filmstrata.incremental.star import append_dimension_items
from filmstrata.incremental.titles import CHANGE_ORDER, is_delete
from filmstrata.layers.gold import people_dimension, people_fact, profession_dimension
from filmstrata.operators.dedup import latest_per_key, deduplicate_by_id
from filmstrata.sinks.keyed import KeyedTable
from filmstrata.sinks.tables import Layer, TableReader
from filmstrata.sources.feeds import NAME_BASICS, NAME_UPDATES
from filmstrata.streaming.batches import start_foreach_batch
from filmstrata.workspace import materialize

PEOPLE = "dim_peoples"
PROFESSIONS = "dim_professions"
PEOPLE_FACT = "fact_people_related"
LAST_CHANGES = "people_last_changes"


def _uses_outer_join(gold: Layer) -> bool:
    return gold.descriptor(PROFESSIONS).properties.get("outer", False)


def store_people(silver: TableReader, gold: Layer) -> None:
    """Initialize the three tables if needed, with people deduplicated and keyed for merges."""
    people = deduplicate_by_id(silver.read(NAME_BASICS.table), "nconst")
    if not gold.has(PROFESSIONS):
        gold.write(PROFESSIONS, profession_dimension(silver.read(NAME_BASICS.table)))

    def create_table(table: str) -> None:
        if table == PEOPLE:
            df = people_dimension(people)
        else:
            df = people_fact(
                people, gold.read(PROFESSIONS), outer=_uses_outer_join(gold)
            )
        KeyedTable.create(gold, table, df, "nconst")

    missing_tables = [
        table for table in (PEOPLE, PEOPLE_FACT) if not KeyedTable.exists(gold, table)
    ]
    run_concurrently(
        gold.spark, [partial(create_table, table) for table in missing_tables]
    )


def start_people_changes(
    changes: DataFrame, gold: Layer, interval: str | None = None
) -> StreamingQuery:
    """Apply upserts and deletes to the people tables. Profession IDs are stable, and new professions are appended.

    The tables are derived from the latest change per person, with deletes retained as tombstones. A late-arriving
    older change therefore never overwrites a newer one, and a batch can safely be replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_changes = materialize(
            latest_per_key(NAME_UPDATES.typed(batch_df), ["nconst"], CHANGE_ORDER),
            "changes",
        )
        changed_ids = batch_changes.select("nconst")
        if not KeyedTable.exists(gold, LAST_CHANGES):
            buckets = KeyedTable(gold, PEOPLE).buckets
            KeyedTable.create(
                gold, LAST_CHANGES, batch_changes.where(F.lit(False)), "nconst", buckets
            )
        last_changes_table = KeyedTable(gold, LAST_CHANGES)
        stored_changes = last_changes_table.rows().join(changed_ids, "nconst", "semi")
        latest_changes = materialize(
            latest_per_key(
                stored_changes.unionByName(batch_changes), ["nconst"], CHANGE_ORDER
            ),
            "people",
        )

        people = latest_changes.where(~is_delete())
        professions = append_dimension_items(
            gold, PROFESSIONS, people, "primaryProfession", "profession"
        )
        updates_by_table = {
            last_changes_table: latest_changes,
            KeyedTable(gold, PEOPLE): people_dimension(people),
            KeyedTable(gold, PEOPLE_FACT): people_fact(
                people, professions, outer=_uses_outer_join(gold)
            ),
        }
        run_concurrently(
            gold.spark,
            [
                partial(table.replace, changed_ids, df)
                for table, df in updates_by_table.items()
            ],
        )

    return start_foreach_batch(changes, gold, PEOPLE_FACT, process_batch, interval)
