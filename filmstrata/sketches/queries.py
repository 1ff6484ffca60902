"""Approximate queries over a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.sinks.tables import Layer
from filmstrata.sketches.distinct import (
    profile_columns,
    estimate_distinct_people,
    people_sketches,
)
from filmstrata.sketches.distributions import frequent_people, vote_quantiles
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import CORE_FEEDS


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of the five core feeds: missing count, maximum length and approximate distinct count."""
    extracts = Extracts(spark, folder)
    return profile_columns(
        {feed.table: extracts.delivered(feed) for feed in CORE_FEEDS}
    )


def approx_people_by_genre_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct credited people per genre and year, plus per-genre totals, from stored sketches."""
    extracts = Extracts(spark, folder)
    gold = Layer.scratch(spark, "gold")
    return estimate_distinct_people(
        gold.write(
            "people_sketches", people_sketches(extracts.credits, extracts.titles)
        )
    )


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate vote count percentiles per title type, for choosing minimum vote thresholds."""
    extracts = Extracts(spark, folder)
    return vote_quantiles(extracts.titles, extracts.ratings)


def approx_frequent_people(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequently credited people in each credit category."""
    return frequent_people(Extracts(spark, folder).credits)
