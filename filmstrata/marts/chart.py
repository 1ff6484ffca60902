"""Build the weighted rating chart using exact, arbitrary-precision arithmetic.

Spark decimals are limited to 38 digits, so the few distinct rating and vote count pairs are scored in Python.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator
from decimal import MAX_EMAX, MAX_PREC, Decimal, localcontext
from fractions import Fraction
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import TEXT, plain_integer, to_decimal_string
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import SortedGroups
from filmstrata.workspace import materialize

# Serialize this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RATING_TOTAL_SCHEMA = pa.schema(
    {"titleType": pa.string(), "total": pa.string(), "titles": pa.int64()}
)
_BYTE_INVERSION_TABLE = bytes(range(255, -1, -1))


def _encode_sortable_integer(number: int) -> bytes:
    magnitude_bytes = abs(number).to_bytes((number.bit_length() + 7) // 8)
    key = b"\x80" + len(magnitude_bytes).to_bytes(4) + magnitude_bytes
    return key.translate(_BYTE_INVERSION_TABLE) if number < 0 else key


def sort_key(value: Fraction) -> bytes:
    """Encode a fraction as order-preserving bytes: its continued fraction terms, with every second term inverted."""
    numerator = value.numerator
    denominator = value.denominator
    terms = []
    for index in count():
        term = (
            _encode_sortable_integer(numerator // denominator)
            if denominator
            else b"\xff"
        )
        terms.append(term.translate(_BYTE_INVERSION_TABLE) if index % 2 else term)
        if not denominator:
            return b"".join(terms)
        numerator, denominator = denominator, numerator % denominator


def _sum_ratings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals = defaultdict(Decimal)
        title_counts = defaultdict(int)
        with localcontext(prec=MAX_PREC, Emax=MAX_EMAX):
            for row in batch.to_pylist():
                totals[row["titleType"]] += Decimal(row["rating"]) * row["count"]
                title_counts[row["titleType"]] += row["count"]
        yield pa.record_batch(
            [[*totals], [*map(str, totals.values())], [*title_counts.values()]],
            schema=_RATING_TOTAL_SCHEMA,
        )


def _mean_rating(parts: pa.Table) -> pa.Table:
    """Compute a title type's mean rating in hundredths, rounding half away from zero."""
    total = sum(
        Fraction(Decimal(partial_sum)) for partial_sum in parts["total"].to_pylist()
    )
    title_count = sum(parts["titles"].to_pylist())
    mean_hundredths = math.floor(abs(total) * 100 / title_count + Fraction(1, 2)) * (
        -1 if total < 0 else 1
    )
    return pa.table(
        {
            "titleType": parts["titleType"][:1],
            "mean": [str(Decimal(mean_hundredths))],
            "type_titles": [title_count],
        }
    )


def _add_weighted_scores(rating_groups: DataFrame, prior_votes: int) -> DataFrame:
    @F.arrow_udf("score double, best_first binary")
    def compute_scores(ratings: pa.Array, votes: pa.Array, means: pa.Array) -> pa.Array:
        scores = [
            (
                Fraction(Decimal(rating)) * num_votes
                + Fraction(Decimal(mean)) * prior_votes / 100
            )
            / (num_votes + prior_votes)
            for rating, num_votes, mean in zip(
                ratings.to_pylist(), votes.to_pylist(), means.to_pylist()
            )
        ]
        float_scores = pa.array(
            [float(Decimal(score.numerator) / score.denominator) for score in scores],
            pa.float64(),
        )
        sort_keys = pa.array([sort_key(-score) for score in scores], pa.binary())
        return pa.StructArray.from_arrays(
            [float_scores, sort_keys], ["score", "best_first"]
        )

    return (
        rating_groups.withColumn("exact", compute_scores("rating", "votes", "mean"))
        .select("*", "exact.*")
        .drop("exact", "mean")
    )


def weighted_rating_chart(
    titles: DataFrame, ratings: DataFrame, prior_votes: int = 1000
) -> DataFrame:
    """Rank rated titles within each type by Bayesian average, adding ``prior_votes`` votes at the type's mean rating.

    Scores are compared as exact fractions. Pass ``averageRating`` as the raw source string to avoid
    floating-point precision loss. Titles with the same rating and vote count share a rank.
    """
    valid_ratings = ratings.select(
        "tconst",
        to_decimal_string(ratings, "averageRating").alias("rating"),
        plain_integer(F.col("numVotes").cast(TEXT)).alias("votes"),
    ).where("rating IS NOT NULL AND votes > 0")
    # A title type is never an empty string, so that is a safe sentinel for null join keys.
    title_types = deduplicate_by_id(titles, "tconst", "titleType").fillna(
        "", "titleType"
    )
    rated_titles = materialize(
        title_types.join(deduplicate_by_id(valid_ratings, "tconst"), "tconst"), "chart"
    )

    group_keys = ["titleType", "rating", "votes"]
    type_stats = (
        rated_titles.groupBy("titleType", "rating")
        .count()
        .mapInArrow(_sum_ratings, "titleType string, total string, titles long")
        .groupBy("titleType")
        .applyInArrow(_mean_rating, "titleType string, mean string, type_titles long")
    )
    rating_groups = lookup_join(
        rated_titles.groupBy(*group_keys).count(),
        materialize(type_stats, "types"),
        "titleType",
        skew=rated_titles,
    )
    scored = materialize(_add_weighted_scores(rating_groups, prior_votes), "scores")

    tie_counts = scored.groupBy("titleType", "best_first").agg(
        F.sum("count").alias("tied")
    )
    ranks = (
        SortedGroups.of(tie_counts, ["titleType"], ["best_first"])
        .with_columns(running={"so_far": F.col("tied")})
        .rows
    )
    ranks = ranks.select(
        "titleType", "best_first", (F.col("so_far") - F.col("tied") + 1).alias("rnk")
    )
    ranked = lookup_join(scored, ranks, ["titleType", "best_first"]).select(
        *group_keys, "score", "rnk", "type_titles"
    )
    return lookup_join(rated_titles, ranked, group_keys).select(
        "tconst",
        F.nullif("titleType", F.lit("")).alias("titleType"),
        "score",
        "rnk",
        "type_titles",
    )
