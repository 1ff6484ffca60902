"""Marts for regional title names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join


def _filter_regional_akas(akas: DataFrame) -> DataFrame:
    return akas.where(F.col("region").isNotNull()).withColumnRenamed(
        "titleId", "tconst"
    )


def localized_titles(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Select one name per title and region, preferring display names, then the lowest ``ordering``."""
    preference = F.struct(
        (~F.array_contains("types", "display").eqNullSafe(True)).alias("not_display"),
        F.col("ordering").isNull().alias("no_ordering"),
        "ordering",
        F.col("title").alias("local_title"),
        F.col("language").isNull().alias("no_language"),
        "language",
    )
    return (
        _filter_regional_akas(akas)
        .where(F.col("title").isNotNull())
        .groupBy("tconst", "region")
        .agg(F.min(preference).alias("best"))
        .join(deduplicate_by_id(titles, "tconst", "primaryTitle"), "tconst")
        .select(
            "tconst",
            "region",
            "best.local_title",
            "best.language",
            (~F.col("best.local_title").eqNullSafe(F.col("primaryTitle"))).alias(
                "differs"
            ),
        )
    )


def region_coverage(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Count localized and retitled titles per region and type, with the share of the type that is localized."""
    unique_titles = deduplicate_by_id(titles, "tconst", "titleType", "primaryTitle")
    # Wrap the type in a struct to make the join key null-safe.
    unique_titles = unique_titles.withColumn("type", F.struct("titleType")).drop(
        "titleType"
    )
    region_counts = (
        lookup_join(
            _filter_regional_akas(akas).select("tconst", "region", "title", "language"),
            unique_titles,
            "tconst",
        )
        .groupBy("region", "type")
        .agg(
            F.count_distinct("tconst").alias("titles"),
            F.count_distinct(
                F.when(F.col("title") != F.col("primaryTitle"), F.col("tconst"))
            ).alias("retitled"),
            F.count_distinct("language").alias("languages"),
        )
    )
    coverage = (F.col("titles") / F.col("count")).alias("coverage")
    return region_counts.join(unique_titles.groupBy("type").count(), "type").select(
        "region", "type.titleType", "titles", "retitled", "languages", coverage
    )
