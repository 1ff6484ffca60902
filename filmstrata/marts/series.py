"""Marts for series, seasons and episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.ratings import is_rated, weighted_rating
from filmstrata.marts.grain import get_rated_titles, titles_with_ratings
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import SortedGroups

_EPISODE_POSITION_COLUMNS = ("parentTconst", "seasonNumber", "episodeNumber")


def episode_guide(
    episodes: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Number the episodes of known series in viewing order and add their titles, rating and next episode."""
    unique_episodes = deduplicate_by_id(
        episodes.dropna(subset="parentTconst"), "tconst", *_EPISODE_POSITION_COLUMNS
    ).withColumns(
        {
            "no_season": F.col("seasonNumber").isNull(),
            "no_number": F.col("episodeNumber").isNull(),
        }
    )
    viewing_order = [
        "no_season",
        "seasonNumber",
        "no_number",
        "episodeNumber",
        "tconst",
    ]
    numbered_episodes = (
        SortedGroups.of(unique_episodes, ["parentTconst"], viewing_order)
        .with_columns(
            running={"running_no": F.lit(1)}, following={"next_tconst": F.col("tconst")}
        )
        .rows
    )
    title_names = deduplicate_by_id(titles, "tconst", "primaryTitle")
    return (
        lookup_join(
            numbered_episodes,
            title_names.toDF("parentTconst", "series_title"),
            "parentTconst",
            skew=episodes,
        )
        .join(title_names.toDF("tconst", "episode_title"), "tconst", "left")
        .join(deduplicate_by_id(ratings, "tconst", "averageRating"), "tconst", "left")
        .select(
            "tconst",
            "parentTconst",
            "series_title",
            "episode_title",
            "seasonNumber",
            "episodeNumber",
            "averageRating",
            "running_no",
            "next_tconst",
        )
    )


def season_summary(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the episode count, numbering gaps, vote-weighted rating and best episode of each season."""
    episode_number = F.when(F.col("episodeNumber") > 0, F.col("episodeNumber"))
    ranking_key = F.struct(
        (-F.col("averageRating")).alias("rating"),
        (-F.col("numVotes")).alias("votes"),
        "tconst",
    )
    return (
        titles_with_ratings(
            episodes.dropna(subset="parentTconst"), ratings, *_EPISODE_POSITION_COLUMNS
        )
        .groupBy("parentTconst", "seasonNumber")
        .agg(
            F.count("*").alias("episodes"),
            (
                F.coalesce(F.max(episode_number), F.lit(0))
                - F.count_distinct(episode_number)
            ).alias("number_gaps"),
            F.count("numVotes").alias("rated_episodes"),
            weighted_rating().alias("weighted_rating"),
            F.min(F.when(is_rated(), ranking_key))["tconst"].alias("best_tconst"),
        )
    )


def series_trends(episodes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the rating trend of each series by linear regression over its vote-weighted season ratings.

    Only numbered seasons with a rated episode are included, and a series needs at least two of them.
    """
    season = F.col("seasonNumber")
    rating = F.col("rating")
    return (
        deduplicate_by_id(
            episodes.dropna(subset=["parentTconst", "seasonNumber"]),
            "tconst",
            "parentTconst",
            "seasonNumber",
        )
        .join(get_rated_titles(ratings), "tconst")
        .groupBy("parentTconst", season)
        .agg(weighted_rating().alias("rating"))
        .groupBy("parentTconst")
        .agg(
            F.count("*").alias("rated_seasons"),
            F.min_by(rating, season).alias("first_rating"),
            F.max_by(rating, season).alias("last_rating"),
            F.regr_slope(rating, season).alias("change_per_season"),
        )
        .where(F.col("rated_seasons") > 1)
    )
