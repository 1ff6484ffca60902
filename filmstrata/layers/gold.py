"""Gold layer: a star schema of four dimensions and three fact tables, plus two pass-through tables.

The fact tables do not deduplicate their sources: duplicate rows, duplicate list items and empty list
items all produce rows. ``fact_final`` also repeats a title's votes for every genre, person and profession,
so compute sums from the marts, which count each title once.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import HotKeys, fan_out_join, lookup_join
from filmstrata.operators.ranking import number_rows
from filmstrata.operators.sizing import fits_broadcast
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.sinks.tables import Layer, TableReader

FACT_PARTITIONS = ("titleType", "startYear")


def title_dimension(titles: DataFrame) -> DataFrame:
    return titles.select(
        "tconst",
        "titleType",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "startYear",
        "endYear",
        "runtimeMinutes",
    )


def people_dimension(people: DataFrame) -> DataFrame:
    return people.select("nconst", "primaryName", "birthYear", "deathYear")


def get_distinct_list_values(
    rows: DataFrame, list_column: str, item_column: str
) -> DataFrame:
    """Return the distinct non-empty items of a list column."""
    return (
        rows.select(F.explode_outer(list_column).alias(item_column))
        .where(F.col(item_column) != "")
        .distinct()
    )


def build_list_dimension(
    rows: DataFrame, list_column: str, item_column: str
) -> DataFrame:
    """Build a dimension from a list column, assigning ``<item_column>_id`` from 1 in code point order."""
    numbered = number_rows(
        get_distinct_list_values(rows, list_column, item_column), [item_column], "id"
    )
    return numbered.select(
        item_column, F.col("id").cast("int").alias(f"{item_column}_id")
    )


def genre_dimension(titles: DataFrame) -> DataFrame:
    return build_list_dimension(titles, "genres", "genre")


def profession_dimension(people: DataFrame) -> DataFrame:
    return build_list_dimension(people, "primaryProfession", "profession")


def assign_person_ids(people: DataFrame, credits: DataFrame) -> DataFrame:
    """Assign consecutive surrogate keys to all people with a profile or a credit."""
    profile_ids = people.select("nconst", F.lit(True).alias("has_profile"))
    credited_ids = credits.select("nconst", F.lit(False).alias("has_profile"))
    all_ids = (
        profile_ids.unionByName(credited_ids)
        .dropna()
        .groupBy("nconst")
        .agg(F.max("has_profile").alias("has_profile"))
    )
    return number_rows(all_ids, ["nconst"], "person_id").select(
        "nconst", "person_id", "has_profile"
    )


def _explode_items(list_column: str, outer: bool) -> Column:
    return F.explode_outer(list_column) if outer else F.explode(list_column)


def explode_title_genres(titles: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode titles to one row per genre item. With ``outer``, a title without genres gets one row with a null genre."""
    return titles.select("tconst", _explode_items("genres", outer).alias("genre"))


def explode_profession_titles(people: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode people to one row per profession and known-for title. With ``outer``, a missing list yields a null."""
    by_profession = people.select(
        "nconst",
        _explode_items("primaryProfession", outer).alias("profession"),
        "knownForTitles",
    )
    return by_profession.select(
        "nconst",
        "profession",
        _explode_items("knownForTitles", outer).alias("people_known_for_title"),
    )


def lookup_title_genre_ids(
    titles: DataFrame, genres: DataFrame, *, outer: bool = False
) -> DataFrame:
    """Look up the id of each item in a title's genre list. Empty items get a null id."""
    return lookup_join(
        explode_title_genres(titles, outer=outer), genres, "genre", "left"
    ).select("tconst", "genre_id")


def title_fact(
    titles: DataFrame, ratings: DataFrame, genres: DataFrame, *, outer: bool = False
) -> DataFrame:
    """Build the title-genre fact with ratings (null if unrated). Titles without genres are kept only with ``outer``."""
    ratings = ratings.select("tconst", "averageRating", "numVotes")
    return fan_out_join(
        lookup_title_genre_ids(titles, genres, outer=outer),
        ratings,
        "tconst",
        "left",
        skew=titles,
    )


def people_fact(
    people: DataFrame, professions: DataFrame, *, outer: bool = False
) -> DataFrame:
    """Build the person-title links, one per profession. People missing either list are kept only with ``outer``."""
    links = lookup_join(
        explode_profession_titles(people, outer=outer),
        professions,
        "profession",
        "left",
    )
    return links.select("nconst", "people_known_for_title", "profession_id")


def with_linked_people(
    title_rows: DataFrame,
    links: DataFrame,
    *,
    skew: HotKeys | DataFrame | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Left join title rows to the person-title links. Unmatched rows appear once, with a null person."""
    links = links.withColumnRenamed("people_known_for_title", "tconst")
    return fan_out_join(
        title_rows, links, "tconst", "left", skew=skew, cluster_by=cluster_by
    )


def final_fact(
    by_genre: DataFrame,
    links: DataFrame,
    titles: DataFrame,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Build the denormalized fact table of title, genre, rating, person and profession.

    The title columns are joined first, so no join runs after the fan-out on ``links``.
    """
    hot_keys = (
        None
        if fits_broadcast(titles) and fits_broadcast(links)
        else HotKeys.find(by_genre, "tconst")
    )
    enriched = fan_out_join(by_genre, titles, "tconst", skew=hot_keys)
    return with_linked_people(
        enriched, links, skew=hot_keys, cluster_by=cluster_by
    ).select(
        "tconst",
        "nconst",
        "profession_id",
        "genre_id",
        "averageRating",
        "numVotes",
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "endYear",
        "runtimeMinutes",
        *FACT_PARTITIONS,
    )


@dataclass(frozen=True)
class _TableSpec:
    """Definition of a gold table. ``build`` takes the listed silver tables, followed by the listed gold tables."""

    build: Callable[..., DataFrame]
    silver: Sequence[str] = ()
    gold: Sequence[str] = ()
    partition_by: Sequence[str] = ()


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _get_table_specs(outer: bool = False) -> dict[str, _TableSpec]:
    """Return the gold table specs in topological order, with each table after its dependencies."""
    build_title_fact = partial(title_fact, outer=outer)
    build_people_fact = partial(people_fact, outer=outer)
    return {
        "dim_genres": _TableSpec(genre_dimension, ["title_basics"]),
        "dim_professions": _TableSpec(profession_dimension, ["name_basics"]),
        "dim_titles": _TableSpec(title_dimension, ["title_basics"]),
        "dim_peoples": _TableSpec(people_dimension, ["name_basics"]),
        "fact_title_related": _TableSpec(
            build_title_fact, ["title_basics", "title_ratings"], ["dim_genres"]
        ),
        "fact_people_related": _TableSpec(
            build_people_fact, ["name_basics"], ["dim_professions"]
        ),
        "fact_final": _TableSpec(
            partial(final_fact, cluster_by=FACT_PARTITIONS),
            gold=["fact_title_related", "fact_people_related", "dim_titles"],
            partition_by=FACT_PARTITIONS,
        ),
        "title_akas": _TableSpec(_identity, ["title_akas"]),
        "title_principals": _TableSpec(_identity, ["title_principals"]),
    }


GOLD_TABLES = tuple(_get_table_specs())


def load_gold(
    silver: TableReader,
    gold: Layer,
    tables: Collection[str] = GOLD_TABLES,
    *,
    outer: bool = False,
    journal: Journal | None = None,
) -> None:
    """Overwrite the given gold tables and their dependencies, so the fact tables use this run's surrogate keys.

    With ``outer``, titles and people with missing lists are kept in the fact tables, with nulls.
    """
    if unknown_tables := sorted(set(tables) - set(GOLD_TABLES)):
        raise ValueError(f"unknown gold tables {unknown_tables}")
    specs = _get_table_specs(outer)
    required_tables = set(tables)
    for table, spec in reversed(specs.items()):
        if table in required_tables:
            required_tables.update(spec.gold)

    def build_table(table: str, spec: _TableSpec) -> None:
        df = spec.build(*map(silver.read, spec.silver), *map(gold.read, spec.gold))
        gold.write(
            table, df, partition_by=spec.partition_by, properties={"outer": outer}
        )

    steps = {
        f"gold.{table}": partial(build_table, table, spec)
        for table, spec in specs.items()
        if table in required_tables
    }
    dependencies = {
        f"gold.{table}": [f"gold.{source}" for source in spec.gold]
        for table, spec in specs.items()
    }
    run_steps(gold.spark, steps, journal, dependencies)


def is_outer(gold: Layer) -> bool:
    """Return whether the stored star schema was loaded with ``outer``."""
    return gold.descriptor("fact_final").properties.get("outer", False)


def read_fact_slice(
    gold: TableReader, title_type: str, first_year: int, last_year: int, min_votes: int
) -> DataFrame:
    """Read the final fact filtered by title type, year range and minimum votes, with partition and column pruning."""
    partition_filter = (F.col("titleType") == title_type) & F.col("startYear").between(
        first_year, last_year
    )
    df = gold.read("fact_final").where(
        partition_filter & (F.col("numVotes") >= min_votes)
    )
    return df.select("tconst", "nconst", "startYear", "averageRating", "numVotes")
