"""Serving layer: the star schema with explicit columns, sort keys and partitioning, for analysts to query."""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from filmstrata.layers.gold import FACT_PARTITIONS
from filmstrata.operators.joins import lookup_join
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.sinks.tables import Layer, TableReader, cluster_by_columns
from filmstrata.sinks.targets import LoadRejectedError, ServedTable, ServingTarget

_log = logging.getLogger(__name__)

# Each spec lists the table name, column types, sort key and optional partition columns.
_SERVED_TABLE_SPECS = (
    ServedTable(
        "fact_final",
        {
            "tconst": "string",
            "nconst": "string",
            "profession_id": "int",
            "genre_id": "int",
            "averageRating": "float",
            "numVotes": "int",
            "primaryTitle": "string",
            "originalTitle": "string",
            "isAdult": "int",
            "endYear": "int",
            "runtimeMinutes": "int",
            "titleType": "string",
            "startYear": "int",
        },
        FACT_PARTITIONS,
        FACT_PARTITIONS,
    ),
    ServedTable(
        "fact_title_related",
        {
            "tconst": "string",
            "genre_id": "int",
            "averageRating": "float",
            "numVotes": "int",
        },
        ["tconst"],
    ),
    ServedTable(
        "fact_people_related",
        {
            "nconst": "string",
            "people_known_for_title": "string",
            "profession_id": "int",
        },
        ["nconst"],
    ),
    ServedTable(
        "dim_titles",
        {
            "tconst": "string",
            "titleType": "string",
            "originalTitle": "string",
            "isAdult": "int",
            "startYear": "int",
            "endYear": "int",
            "runtimeMinutes": "string",
        },
        FACT_PARTITIONS,
        FACT_PARTITIONS,
    ),
    ServedTable(
        "dim_peoples",
        {
            "nconst": "string",
            "primaryName": "string",
            "birthYear": "int",
            "deathYear": "int",
        },
        ["birthYear"],
    ),
    ServedTable("dim_genres", {"genre": "string", "genre_id": "int"}, ["genre_id"]),
    ServedTable(
        "dim_professions",
        {"profession": "string", "profession_id": "int"},
        ["profession_id"],
    ),
)
SERVED_TABLES = {table.name: table for table in _SERVED_TABLE_SPECS}


def load_serving(
    gold: Layer,
    target: ServingTarget,
    tables: Collection[str] = tuple(SERVED_TABLES),
    *,
    max_shrink: float | None = None,
    journal: Journal | None = None,
) -> None:
    """Overwrite the given serving tables from gold.

    No table is published until all are loaded and validated: gold regenerates its surrogate keys, so joining
    a new dimension to an old fact would return the wrong names. With ``max_shrink``, the load is rejected if a
    table would lose more than that fraction of its served rows, which keeps a truncated feed from reaching readers.
    """

    def load_table(table: ServedTable) -> None:
        source = gold.read(table.name)
        _log.info("serving %s from %s", table.name, source.schema.simpleString())
        df = table.conform(source)
        row_count = source.count()
        if max_shrink is not None and target.serves(table.name):
            previous_count = target.read(table.name).count()
            if previous_count - row_count > max_shrink * previous_count:
                raise LoadRejectedError(
                    f"{table.name}: would shrink from {previous_count} to {row_count} rows"
                )
        # Skip the shuffle if the gold table is already partitioned by the same columns.
        if table.partition_by and gold.partition_columns(table.name) != list(
            table.partition_by
        ):
            df = cluster_by_columns(df, table.partition_by)
        target.load(table, df, row_count)

    target.create_database()
    run_steps(
        gold.spark,
        {
            f"serving.{name}": partial(load_table, SERVED_TABLES[name])
            for name in tables
        },
        journal,
    )
    run_steps(
        gold.spark,
        {f"published.{name}": partial(target.publish, name) for name in tables},
        journal,
    )


def resolve_fact_dimensions(reader: TableReader) -> DataFrame:
    """Return the final fact with genre and profession ids replaced by their names."""
    fact = reader.read("fact_final")
    column_mapping = {"profession_id": "profession", "genre_id": "genre"}
    resolved = lookup_join(
        fact, reader.read("dim_professions"), "profession_id", "left"
    )
    resolved = lookup_join(
        resolved, reader.read("dim_genres"), "genre_id", "left", skew=fact
    )
    return resolved.select(
        *(column_mapping.get(column, column) for column in fact.columns)
    )
