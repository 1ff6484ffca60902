"""Queries that train and apply each model on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.learning.evaluation import genre_hit_rate, rating_error
from filmstrata.learning.features import is_held_out
from filmstrata.learning.missing_genres import predict_genres
from filmstrata.learning.segments import people_segments
from filmstrata.learning.suggestions import suggest_collaborators
from filmstrata.learning.title_rating import predict_ratings
from filmstrata.sources.extracts import Extracts


def learn_title_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return a predicted rating for every title, with the actual rating where available."""
    extracts = Extracts(spark, folder)
    return predict_ratings(extracts.titles, extracts.ratings)


def learn_missing_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a genre for unlabelled titles and for the held-out titles used in evaluation."""
    extracts = Extracts(spark, folder)
    return predict_genres(extracts.titles, extracts.credits)


def learn_held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the rating and genre predictions on held-out titles."""
    rating_metrics = rating_error(learn_title_rating(spark, folder))
    return rating_metrics.unionByName(
        genre_hit_rate(
            learn_missing_genres(spark, folder), Extracts(spark, folder).titles
        )
    )


def learn_people_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster people into eight segments by the genre distribution of their titles."""
    extracts = Extracts(spark, folder)
    return people_segments(extracts.credits, extracts.titles)


def learn_collaborator_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest ten likely future collaborators for each director, excluding held-out titles from training."""
    return suggest_collaborators(Extracts(spark, folder).credits.where(~is_held_out()))
