"""Jobs that run a layer's intermediate steps in isolation on a folder of extracts, for tracing row lineage."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.layers import gold, reports
from filmstrata.layers.bronze import replace_missing_with_null
from filmstrata.layers.queries import stored_gold
from filmstrata.sinks.tables import Layer, cluster_by_columns, save_table
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import TITLE_BASICS


def missing_title_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each title column that become null in bronze."""
    return reports.null_counts(
        replace_missing_with_null(Extracts(spark, folder).delivered(TITLE_BASICS))
    )


def title_genre_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per title and genre item."""
    return gold.explode_title_genres(Extracts(spark, folder).titles)


def profession_title_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per person, profession and known-for title."""
    return gold.explode_profession_titles(Extracts(spark, folder).people)


def genre_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genres, before surrogate keys are assigned."""
    return gold.get_distinct_list_values(
        Extracts(spark, folder).titles, "genres", "genre"
    )


def profession_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct professions, before surrogate keys are assigned."""
    return gold.get_distinct_list_values(
        Extracts(spark, folder).people, "primaryProfession", "profession"
    )


def titles_with_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each title's genre items to their ids. Empty items are kept with a null id."""
    titles = Extracts(spark, folder).titles
    return gold.lookup_title_genre_ids(titles, gold.genre_dimension(titles))


def titles_with_linked_people(spark: SparkSession, folder: str) -> DataFrame:
    """Left join the title fact to the people fact on the known-for title."""
    fact_tables = ("fact_title_related", "fact_people_related")
    return gold.with_linked_people(
        *map(stored_gold(spark, folder, *fact_tables).read, fact_tables)
    )


def _export_and_read(df: DataFrame, table: str, **write_options) -> DataFrame:
    layer = Layer.scratch(df.sparkSession, "export")
    layer.create_database()
    save_table(df, layer.sql_name(table), path=layer.path(table), **write_options)
    return layer.read(table)


def titles_saved_as_orc(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed titles as an ORC catalog table and read them back."""
    return _export_and_read(Extracts(spark, folder).titles, "titles", file_format="orc")


def akas_saved_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Export the typed alternate titles partitioned by region and read them back."""
    akas = Extracts(spark, folder).akas
    return _export_and_read(
        cluster_by_columns(akas, ["region"]), "akas", partition_by=["region"]
    ).select(*akas.columns)
