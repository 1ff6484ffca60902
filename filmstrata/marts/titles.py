"""Marts for titles: the analytical dataset, trends, casts and detail records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.ratings import total_votes
from filmstrata.functions.values import distinct_items, coalesce_array, plain_integer
from filmstrata.marts.grain import titles_with_ratings
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from filmstrata.operators.ranking import top_per_group

CAST_CATEGORIES = ("actor", "actress", "self")


def title_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each title with its type, year, runtime, genres, rating and votes."""
    unique_titles = deduplicate_by_id(
        titles,
        "tconst",
        "primaryTitle",
        "titleType",
        "startYear",
        "runtimeMinutes",
        "genres",
    )
    return unique_titles.withColumn(
        "runtimeMinutes", plain_integer("runtimeMinutes")
    ).join(
        deduplicate_by_id(ratings, "tconst", "averageRating", "numVotes"),
        "tconst",
        "left",
    )


def year_trend(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count titles and votes per type and year, with the previous year's title count and a running total."""
    yearly_totals = (
        titles_with_ratings(titles, ratings, "titleType", "startYear")
        .groupBy("titleType", "startYear")
        .agg(
            F.count("*").alias("titles"),
            F.count("numVotes").alias("rated_titles"),
            total_votes().alias("votes"),
        )
    )
    year_window = Window.partitionBy("titleType").orderBy(
        F.col("startYear").cast("long")
    )
    has_year = F.col("startYear").isNotNull()
    title_count = F.sum(F.when(has_year, F.col("titles")))
    return yearly_totals.select(
        "*",
        F.when(
            has_year, F.zeroifnull(title_count.over(year_window.rangeBetween(-1, -1)))
        ).alias("previous_year_titles"),
        title_count.over(year_window).alias("titles_to_date"),
    )


def title_cast(titles: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Join distinct credits to title and person names, dropping credits with an unknown title or person."""
    cast = credits.select("tconst", "ordering", "nconst", "category")
    cast = lookup_join(
        cast,
        deduplicate_by_id(titles, "tconst", "primaryTitle"),
        "tconst",
        distinct=True,
    )
    cast = lookup_join(
        cast, deduplicate_by_id(people, "nconst", "primaryName"), "nconst", skew=credits
    )
    return cast.select(
        "tconst", "primaryTitle", "ordering", "nconst", "primaryName", "category"
    )


def _get_top_billed_cast(cast_credits: DataFrame, leads: int) -> DataFrame:
    """Return the ``leads`` top-billed people per title, ranked as ``rnk``, with the title's ``cast_size``."""
    hot_keys = HotKeys.find(cast_credits, "tconst")
    salted_key = ["tconst", SALT_COLUMN]
    salted_credits = hot_keys.gather(
        cast_credits.select("tconst", "nconst", "ordering"), "nconst"
    )
    cast = salted_credits.groupBy(*salted_key, "nconst").agg(
        F.min("ordering").alias("billing")
    )
    cast = cast.withColumn(
        "cast_size", F.count("*").over(Window.partitionBy(*salted_key))
    )
    order = [F.asc_nulls_last("billing"), "nconst"]
    top_cast = top_per_group(cast, salted_key, order, leads)
    if hot_keys.pieces:
        total_size = F.sum(F.when(F.col("rnk") == 1, F.col("cast_size"))).over(
            Window.partitionBy("tconst")
        )
        is_hot = hot_keys.piece_count > 1
        merged = top_per_group(
            top_cast.where(is_hot).withColumn("cast_size", total_size),
            ["tconst"],
            order,
            leads,
        )
        top_cast = top_cast.where(~is_hot).unionByName(merged)
    return top_cast.select("tconst", "nconst", "rnk", "cast_size")


def title_profiles(
    titles: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    akas: DataFrame,
    crew: DataFrame,
    leads: int = 5,
) -> DataFrame:
    """Build one nested record per title with its directors, cast size, top ``leads`` cast members and regions."""
    cast_credits = credits.where(
        F.col("category").isin(*CAST_CATEGORIES) & F.col("nconst").isNotNull()
    )
    top_cast = _get_top_billed_cast(cast_credits, max(leads, 1))
    sorted_cast = F.sort_array(
        F.collect_list(
            F.struct("rnk", F.struct("nconst", "primaryName").alias("person"))
        )
    )
    detail_dfs = (
        deduplicate_by_id(crew, "tconst", "directors"),
        lookup_join(
            top_cast,
            deduplicate_by_id(people, "nconst", "primaryName"),
            "nconst",
            "left",
            skew=cast_credits,
        )
        .groupBy("tconst")
        .agg(
            F.max("cast_size").alias("cast_size"),
            F.slice(sorted_cast["person"], 1, leads).alias("top_cast"),
        ),
        akas.groupBy(F.col("titleId").alias("tconst")).agg(
            F.collect_set("region").alias("regions")
        ),
    )
    profiles = deduplicate_by_id(titles, "tconst", "primaryTitle")
    for detail_df in detail_dfs:
        profiles = profiles.join(detail_df, "tconst", "left")
    return profiles.select(
        "tconst",
        "primaryTitle",
        coalesce_array(F.sort_array(distinct_items("directors"))).alias("directors"),
        F.zeroifnull("cast_size").alias("cast_size"),
        coalesce_array("top_cast").alias("top_cast"),
        coalesce_array(F.sort_array("regions")).alias("regions"),
    )
