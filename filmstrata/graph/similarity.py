"""Title similarity based on shared cast and crew."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.operators.joins import lookup_join
from filmstrata.operators.overlap import find_similar_sets


def similar_titles(
    credits: DataFrame,
    titles: DataFrame,
    title_type: str = "movie",
    threshold: Fraction = Fraction(1, 2),
    min_people: int = 3,
) -> DataFrame:
    """Return all ``title_type`` title pairs whose credited people have a Jaccard similarity of at least ``threshold``."""
    title_ids = (
        titles.where(F.col("titleType") == title_type).select("tconst").distinct()
    )
    title_people = lookup_join(
        credits.select("tconst", "nconst"), title_ids, "tconst", "semi"
    ).toDF("set_id", "item")
    return find_similar_sets(title_people, threshold, min_people).toDF(
        "tconst_a", "tconst_b", "shared_people", "similarity"
    )
