"""Jobs that build each layer and its tables from a folder of extracts in a scratch lakehouse.

Each job takes a Spark session and the folder, runs the layer's actual load, and returns the stored result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from filmstrata.layers import gold
from filmstrata.layers.bronze import attach_extracts, load_bronze_from_lines
from filmstrata.layers.serving import SERVED_TABLES, load_serving
from filmstrata.layers.silver import explode_credit_characters, load_silver
from filmstrata.sinks.tables import Layer
from filmstrata.sinks.targets import CatalogTarget, ParquetTarget
from filmstrata.sources import feeds
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import Feed
from filmstrata.sources.lines import read_lines
from filmstrata.workspace import ScratchFolder

SERVING_CATALOG = "serving"


def load_scratch_silver(
    spark: SparkSession, folder: str, selected_feeds: Sequence[Feed] = feeds.CORE_FEEDS
) -> Layer:
    """Load a scratch silver layer, using the extracts in ``folder`` as the bronze tables."""
    bronze = Layer.scratch(spark, "bronze")
    silver = Layer.scratch(spark, "silver")
    attach_extracts(Extracts(spark, folder), bronze, selected_feeds)
    load_silver(bronze, silver, selected_feeds)
    return silver


def stored_gold(spark: SparkSession, folder: str, *tables: str) -> Layer:
    """Return a scratch gold layer with ``tables`` built directly from the extracts in ``folder``."""
    layer = Layer.scratch(spark, "gold")
    gold.load_gold(Extracts(spark, folder), layer, tables)
    return layer


def _build_silver_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    return load_scratch_silver(spark, folder, [feed]).read(feed.table)


def _build_published_table(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    layer = Layer.scratch(spark, "gold")
    gold.load_gold(load_scratch_silver(spark, folder, [feed]), layer, [feed.table])
    return layer.read(feed.table)


def _build_gold_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return stored_gold(spark, folder, table).read(table)


def _served(spark: SparkSession, folder: str, *tables: str) -> ParquetTarget:
    target = ParquetTarget(Layer.scratch(spark, "serving"))
    load_serving(stored_gold(spark, folder, *tables), target, tables)
    return target


def _build_served_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return _served(spark, folder, table).read(table)


def bronze_landed_title_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all landed title files into one bronze table, parsing each file with its own header."""
    return load_bronze_from_lines(
        Extracts(spark, folder).lines,
        Layer.scratch(spark, "bronze"),
        feeds.TITLE_BASICS,
    )


def silver_title_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver titles table, with integer years and an array of genres."""
    return _build_silver_table(spark, folder, feeds.TITLE_BASICS)


def silver_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver ratings table, with values cast to numeric types."""
    return _build_silver_table(spark, folder, feeds.TITLE_RATINGS)


def silver_name_basics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver people table, with integer years and arrays of professions and known-for titles."""
    return _build_silver_table(spark, folder, feeds.NAME_BASICS)


def silver_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed credits into silver and publish them to gold."""
    return _build_published_table(spark, folder, feeds.TITLE_PRINCIPALS)


def silver_title_akas(spark: SparkSession, folder: str) -> DataFrame:
    """Load the typed alternate titles into silver and publish them to gold."""
    return _build_published_table(spark, folder, feeds.TITLE_AKAS)


def silver_title_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver episodes table, with integer season and episode numbers."""
    return _build_silver_table(spark, folder, feeds.TITLE_EPISODE)


def silver_title_crew(spark: SparkSession, folder: str) -> DataFrame:
    """Build the silver crew table, with arrays of directors and writers for each title."""
    return _build_silver_table(spark, folder, feeds.TITLE_CREW)


def silver_credit_characters(spark: SparkSession, folder: str) -> DataFrame:
    """Explode the JSON character arrays in the credits to one row per character played."""
    return explode_credit_characters(Extracts(spark, folder).credits)


def gold_title_akas(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the alternate titles to gold unchanged."""
    return _build_gold_table(spark, folder, "title_akas")


def gold_title_principals(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the credits to gold unchanged."""
    return _build_gold_table(spark, folder, "title_principals")


def gold_dim_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The title dimension."""
    return _build_gold_table(spark, folder, "dim_titles")


def gold_dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Build the genre dimension with consecutive surrogate keys."""
    return _build_gold_table(spark, folder, "dim_genres")


def gold_dim_peoples(spark: SparkSession, folder: str) -> DataFrame:
    """Build the people dimension."""
    return _build_gold_table(spark, folder, "dim_peoples")


def gold_dim_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the profession dimension with consecutive surrogate keys."""
    return _build_gold_table(spark, folder, "dim_professions")


def gold_fact_people_related(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of people by profession and known-for title."""
    return _build_gold_table(spark, folder, "fact_people_related")


def gold_fact_title_related(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table of titles by genre, with their ratings."""
    return _build_gold_table(spark, folder, "fact_title_related")


def gold_fact_final(spark: SparkSession, folder: str) -> DataFrame:
    """Build the denormalized fact of title, genre, rating, person and profession, partitioned by title type and year."""
    return _build_gold_table(spark, folder, "fact_final")


def gold_person_surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to all people with a profile or a credit."""
    extracts = Extracts(spark, folder)
    return gold.assign_person_ids(extracts.people, extracts.credits)


def scan_partition_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Read 2010s movies with at least 100 votes from the final fact, scanning only their ten partitions."""
    return gold.read_fact_slice(
        stored_gold(spark, folder, "fact_final"), "movie", 2010, 2019, min_votes=100
    )


def serve_dim_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the title dimension, excluding the primary title."""
    return _build_served_table(spark, folder, "dim_titles")


def serve_dim_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the genre dimension, sorted by id."""
    return _build_served_table(spark, folder, "dim_genres")


def serve_dim_peoples(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the people dimension, sorted by birth year."""
    return _build_served_table(spark, folder, "dim_peoples")


def serve_dim_professions(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the profession dimension, sorted by id."""
    return _build_served_table(spark, folder, "dim_professions")


def serve_fact_title_related(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the fact table of titles by genre."""
    return _build_served_table(spark, folder, "fact_title_related")


def serve_fact_people_related(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the fact table of people by profession and known-for title."""
    return _build_served_table(spark, folder, "fact_people_related")


def serve_fact_final(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the final fact, partitioned and sorted by title type and year, with the runtime cast to an integer."""
    return _build_served_table(spark, folder, "fact_final")
