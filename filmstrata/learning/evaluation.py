"""Evaluate the models on held-out titles against naive baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.learning.features import is_held_out
from filmstrata.marts.grain import explode_genres
from filmstrata.operators.dedup import deduplicate_by_id


def _compare_with_baseline(
    predictions: DataFrame,
    metric_name: str,
    model_score: Column,
    baseline_score: Column,
) -> DataFrame:
    scores = predictions.where(F.col("subset") == "test").agg(
        F.lit(metric_name), F.count("*"), model_score, baseline_score
    )
    return scores.toDF("measure", "test_titles", "model", "obvious_guess")


def rating_error(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE of the predicted ratings and of a baseline that always predicts the training mean."""

    def rmse(prediction_column: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_column) - F.col("actual_rating")) ** 2))

    train_mean = (
        predictions.where(F.col("subset") == "train")
        .agg(F.avg("actual_rating"))
        .scalar()
    )
    return _compare_with_baseline(
        predictions.withColumn("mean", train_mean),
        "rating_error",
        rmse("predicted_rating"),
        rmse("mean"),
    )


def genre_hit_rate(predictions: DataFrame, titles: DataFrame) -> DataFrame:
    """Compute the fraction of test titles that have their predicted genre, against a most-frequent-genre baseline."""

    def hit_rate(prediction_column: str) -> Column:
        return F.avg(F.array_contains("genres", F.col(prediction_column)).cast("int"))

    genres = deduplicate_by_id(titles, "tconst", "genres")
    genre_counts = (
        genres.where(~is_held_out()).select(explode_genres()).groupBy("genre").count()
    )
    most_frequent_genre = genre_counts.agg(
        F.max(F.struct("count", "genre"))["genre"]
    ).scalar()
    labeled_predictions = predictions.join(genres, "tconst").withColumn(
        "commonest", most_frequent_genre
    )
    return _compare_with_baseline(
        labeled_predictions,
        "genre_hit_rate",
        hit_rate("predicted_genre"),
        hit_rate("commonest"),
    )
