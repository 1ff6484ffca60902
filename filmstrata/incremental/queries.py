"""Incremental jobs that run on a folder of extracts: perform the initial load, then apply the change batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.incremental import star, titles
from filmstrata.layers.gold import FACT_PARTITIONS
from filmstrata.layers.queries import stored_gold
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.sinks.partitions import build_partition_filter
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts


def titles_merge_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Merge all inserts, updates and deletes into the silver titles and return the result."""
    extracts = Extracts(spark, folder)
    silver = Layer.scratch(spark, "silver")
    titles.store_titles(silver, extracts.titles)
    return titles.merge_title_changes(silver, extracts.title_updates).drop("changed_at")


def dim_titles_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of each title's type, name and year, and write it to gold."""
    extracts = Extracts(spark, folder)
    history = titles.build_title_history(extracts.titles, extracts.title_updates)
    return Layer.scratch(spark, "gold").write("dim_titles_history", history)


def dim_genres_stable_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Append new genres to the genre dimension, preserving existing ids."""
    return star.add_new_genres(
        stored_gold(spark, folder, "dim_genres"), Extracts(spark, folder).title_updates
    )


def fact_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply title changes to the final fact and return each partition's row count and whether it was rewritten."""
    extracts = Extracts(spark, folder)
    gold = stored_gold(spark, folder, "fact_final")
    rewritten_partitions = star.refresh_fact_partitions(
        gold, extracts.ratings, extracts.title_updates
    )
    partition_counts = (
        gold.read("fact_final")
        .groupBy(*FACT_PARTITIONS)
        .agg(F.count("*").alias("row_count"))
    )
    return partition_counts.withColumn(
        "rewritten", build_partition_filter(FACT_PARTITIONS, rewritten_partitions)
    )
