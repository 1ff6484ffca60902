"""Segment people by genre distribution using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import distinct_items
from filmstrata.layers.gold import genre_dimension
from filmstrata.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from filmstrata.operators.sizing import estimate_task_count
from filmstrata.workspace import ScratchTable


def _get_credited_genres(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the genres of each person's distinct titles, using a salted join with bounded partition sizes."""
    title_genres = titles.select(
        "tconst", distinct_items("genres").alias("genres")
    ).where(F.array_size("genres") > 0)
    person_titles = credits.select("nconst", "tconst").dropna()
    hot_keys = HotKeys.find(person_titles, "tconst")
    num_partitions = max(
        estimate_task_count(person_titles), estimate_task_count(title_genres)
    )
    salted_genres = (
        hot_keys.replicate(title_genres)
        .repartition(num_partitions, *hot_keys.piece_key)
        .dropDuplicates(["tconst", SALT_COLUMN])
    )
    return (
        hot_keys.gather(person_titles, "nconst", num_partitions)
        .distinct()
        .join(salted_genres, hot_keys.piece_key)
        .select("nconst", "genres")
    )


def build_genre_profiles(
    credits: DataFrame, titles: DataFrame, min_titles: int
) -> DataFrame:
    """Return genre shares, ordered by genre id, for people with at least ``min_titles`` titles that have genres."""
    genres = genre_dimension(titles)
    counts = (
        _get_credited_genres(credits, titles)
        .select("nconst", F.posexplode("genres").alias("place", "genre"))
        .groupBy("nconst", "genre")
        .agg(
            F.count("*").alias("count"), F.count_if(F.col("place") == 0).alias("titles")
        )
    )
    counts_by_person = (
        lookup_join(counts, genres, "genre")
        .groupBy("nconst")
        .agg(
            F.sum("titles").alias("titles"),
            F.sum("count").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("genre_id", "count"))).alias(
                "counts"
            ),
        )
        .where(F.col("titles") >= min_titles)
    )
    genre_ids = F.sequence(F.lit(1), F.lit(genres.count()))
    shares = F.transform(
        genre_ids,
        lambda genre_id: F.zeroifnull(F.col("counts")[genre_id]) / F.col("total"),
    )
    return counts_by_person.select("nconst", "titles", shares.alias("profile"))


def people_segments(
    credits: DataFrame,
    titles: DataFrame,
    segments: int = 8,
    min_titles: int = 3,
    seed: int = 1,
    tolerance: float = 2e-3,
    max_iterations: int = 30,
) -> DataFrame:
    """Return each person's segment and the squared distance from their profile to the segment's centroid.

    K-means stops once no centroid moves by more than ``tolerance``, or after ``max_iterations``.
    """
    profile_table = ScratchTable(
        build_genre_profiles(credits, titles, min_titles), "profiles"
    )
    if not profile_table.count:
        return profile_table.rows.select(
            "nconst", "titles", F.lit(0).alias("segment"), F.lit(0.0).alias("distance")
        )
    profiles = profile_table.rows.withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    model = KMeans(
        k=segments,
        predictionCol="segment",
        maxIter=max_iterations,
        tol=tolerance,
        seed=seed,
    ).fit(profiles)
    assignments = model.transform(profiles)
    # The model's centroids lag one iteration behind its final assignments, so recompute them.
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there is only one row per segment.
    with_centroids = assignments.join(F.broadcast(centroids), "segment")
    return with_centroids.select(
        "nconst", "titles", "segment", squared_distance.alias("distance")
    )
