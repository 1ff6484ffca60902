"""Measures over the ``averageRating`` and ``numVotes`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_rated() -> Column:
    """Check whether a title has a rating and at least one vote."""
    return F.col("averageRating").isNotNull() & (F.col("numVotes") > 0)


def is_complete() -> Column:
    """Check whether a rating update has both a rating and a vote count."""
    return F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()


def total_votes() -> Column:
    return F.coalesce(F.sum("numVotes"), F.lit(0))


def weighted_rating() -> Column:
    """Return the vote-weighted mean rating, or null for a group with no rated rows."""
    return F.try_divide(
        F.sum(F.col("averageRating").cast("double") * F.col("numVotes")),
        F.sum("numVotes"),
    )
