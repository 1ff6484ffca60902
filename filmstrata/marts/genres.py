"""Genre marts. A title is counted once in each of its distinct genres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.ratings import total_votes, weighted_rating
from filmstrata.functions.values import distinct_items
from filmstrata.marts.grain import explode_genres, titles_with_ratings
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import top_per_group
from filmstrata.workspace import materialize


def genre_summary(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate title counts, votes, and unweighted and vote-weighted mean ratings by genre."""
    return (
        titles_with_ratings(titles, ratings, "genres")
        .select(explode_genres(), "averageRating", "numVotes")
        .groupBy("genre")
        .agg(
            F.count("*").alias("titles"),
            F.count("numVotes").alias("rated_titles"),
            total_votes().alias("votes"),
            F.avg("averageRating").alias("mean_rating"),
            weighted_rating().alias("weighted_rating"),
        )
    )


def top_titles_by_genre(
    titles: DataFrame, ratings: DataFrame, k: int = 3, min_votes: int = 10
) -> DataFrame:
    """Return the ``k`` highest-rated titles per genre among those with at least ``min_votes`` votes."""
    eligible_ratings = ratings.where(
        F.col("averageRating").isNotNull() & (F.col("numVotes") >= min_votes)
    )
    output_columns = ["tconst", "primaryTitle", "averageRating", "numVotes"]
    candidates = (
        deduplicate_by_id(titles, "tconst", "primaryTitle", "genres")
        .join(
            deduplicate_by_id(eligible_ratings, "tconst", "averageRating", "numVotes"),
            "tconst",
        )
        .select(explode_genres(), *output_columns)
    )
    top_titles = top_per_group(
        candidates,
        ["genre"],
        [F.desc("averageRating"), F.desc("numVotes"), "tconst"],
        k,
    )
    return top_titles.select("genre", "rnk", *output_columns)


def type_decade_genre_cube(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a cube over type, decade and genre. The ``by_`` flags distinguish subtotals from null values.

    Genre totals do not sum to title totals, so each title is also included once without its genres.
    """
    year = F.col("startYear").cast("long")
    sum_exprs = [F.sum(name).alias(name) for name in ("titles", "numVotes", "points")]
    pre_aggregated = (
        titles_with_ratings(titles, ratings, "titleType", "startYear", "genres")
        .withColumns(
            {
                "titles": F.lit(1),
                "points": F.col("averageRating").cast("double") * F.col("numVotes"),
            }
        )
        .groupBy(
            "titleType",
            (year - F.pmod(year, F.lit(10))).try_cast("int").alias("decade"),
            "genres",
        )
        .agg(*sum_exprs)
    )
    with_genre_flag = pre_aggregated.withColumn(
        "by_genre", F.explode(F.lit([False, True]))
    )
    return (
        with_genre_flag.withColumn(
            "genre",
            F.explode_outer(F.when(F.col("by_genre"), distinct_items("genres"))),
        )
        .groupingSets(
            [
                ["by_genre", "genre", *dimensions]
                for dimensions in (
                    ["titleType", "decade"],
                    ["titleType"],
                    ["decade"],
                    [],
                )
            ],
            "by_genre",
            "genre",
            "titleType",
            "decade",
        )
        .agg(
            (F.grouping("titleType") == 0).alias("by_type"),
            (F.grouping("decade") == 0).alias("by_decade"),
            F.sum("titles").alias("titles"),
            total_votes().alias("votes"),
            F.try_divide(F.sum("points"), F.sum("numVotes")).alias("weighted_rating"),
        )
        .select(
            "by_type",
            "by_decade",
            "by_genre",
            "titleType",
            "decade",
            "genre",
            "titles",
            "votes",
            "weighted_rating",
        )
    )


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and lift (observed over expected frequency) for genre pairs.

    Titles are pre-aggregated by genre set, so pairs are generated once per set rather than per title.
    """
    genre_sets = (
        deduplicate_by_id(titles, "tconst", "genres")
        .groupBy(F.sort_array(distinct_items("genres")).alias("genres"))
        .agg(F.count("*").alias("titles"))
    )
    genre_sets = materialize(genre_sets, "genre_sets").where(F.array_size("genres") > 0)
    genre_counts = (
        genre_sets.select(explode_genres(), "titles")
        .groupBy("genre")
        .agg(F.sum("titles"))
    )
    pairs = (
        genre_sets.select(
            F.posexplode("genres").alias("place", "genre_a"), "genres", "titles"
        )
        .withColumn(
            "genre_b",
            F.explode(F.slice("genres", F.col("place") + 2, F.array_size("genres"))),
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("titles").alias("titles"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, genre_counts.toDF(f"genre_{side}", f"titles_{side}"), f"genre_{side}"
        )
    total_titles = genre_sets.agg(F.sum("titles")).scalar()
    lift = (
        F.col("titles").cast("double")
        * total_titles
        / (F.col("titles_a").cast("double") * F.col("titles_b"))
    )
    return pairs.select(
        "genre_a", "genre_b", "titles", "titles_a", "titles_b", lift.alias("lift")
    )
