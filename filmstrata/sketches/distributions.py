"""Approximate percentiles and heavy hitters for long-tailed count distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.dedup import deduplicate_by_id

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the total row count.
_SKETCH_ERROR = 3.5


def vote_quantiles(
    titles: DataFrame,
    ratings: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate vote count percentiles per title type, with a relative rank error of at most ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "numVotes", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        deduplicate_by_id(titles, "tconst", "titleType")
        .join(
            deduplicate_by_id(ratings.dropna(subset="numVotes"), "tconst", "numVotes"),
            "tconst",
        )
        .groupBy("titleType")
        .agg(
            F.count("*").alias("titles"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select(
            "titleType",
            "titles",
            F.explode("estimates").alias("percentile", "votes_estimate"),
        )
        .select("titleType", "percentile", "titles", "votes_estimate")
    )


def frequent_people(credits: DataFrame, share: float = 0.002) -> DataFrame:
    """Return everyone with at least ``share`` of a category's credits, excluding anyone below ``share / 2``.

    The sketch error is at most ``share / 4``, so a threshold of ``0.75 * share`` satisfies both bounds.
    """
    num_counters = math.ceil(_SKETCH_ERROR / (share / 4))
    top_people = F.call_function(
        "approx_top_k", "nconst", F.lit(math.ceil(2 / share)), F.lit(num_counters)
    )
    return (
        credits.dropna(subset=["nconst", "category"])
        .groupBy("category")
        .agg(F.count("*").alias("category_rows"), top_people.alias("leaders"))
        .select(
            "category",
            "category_rows",
            F.inline("leaders").alias("nconst", "rows_estimate"),
        )
        .where(F.col("rows_estimate") >= 0.75 * share * F.col("category_rows"))
        .select("category", "nconst", "category_rows", "rows_estimate")
    )
