"""Reduce silver tables to one row per title, the grain at which counts and votes are additive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.ratings import is_rated
from filmstrata.functions.values import distinct_items
from filmstrata.operators.dedup import deduplicate_by_id

# Maps each role in the crew feed to the column that lists its person IDs.
CREW_ROLES = {"director": "directors", "writer": "writers"}


def get_rated_titles(ratings: DataFrame) -> DataFrame:
    """Return the rating and vote count of each rated title."""
    return deduplicate_by_id(
        ratings.where(is_rated()), "tconst", "averageRating", "numVotes"
    )


def titles_with_ratings(
    titles: DataFrame, ratings: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per title with ``columns``, plus its rating and vote count (both null if unrated)."""
    return deduplicate_by_id(titles, "tconst", *columns).join(
        get_rated_titles(ratings), "tconst", "left"
    )


def explode_genres() -> Column:
    return F.explode(distinct_items("genres")).alias("genre")


def explode_professions() -> Column:
    return F.explode(distinct_items("primaryProfession")).alias("profession")


def explode_crew_roles(crew: DataFrame) -> DataFrame:
    """Explode each ``crew`` row into one row per ``crew_role`` and ``nconst``, dropping the list columns."""
    role_columns = list(CREW_ROLES.values())
    exploded_roles = F.explode(
        F.map_from_arrays(F.lit(list(CREW_ROLES)), F.array(*role_columns))
    ).alias("crew_role", "people")
    return (
        crew.select("*", exploded_roles)
        .withColumn("nconst", F.explode(distinct_items("people")))
        .drop("people", *role_columns)
    )
