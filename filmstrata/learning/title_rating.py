"""Predict a title's rating from its metadata using ridge regression on categorical features."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import distinct_items, coalesce_array
from filmstrata.learning.features import metadata_features, is_held_out, trait
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.workspace import materialize

LOWEST_RATING, HIGHEST_RATING = 1.0, 10.0

# Maximum value accepted by Spark's integer parameters.
_UNLIMITED = 2**31 - 1


def predict_ratings(
    titles: DataFrame,
    ratings: DataFrame,
    prior_titles: int = 20,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Return a predicted rating for every title, with its ``subset``: train, test (held out) or unlabelled.

    Regularisation halves the weight of a feature that occurs in ``prior_titles`` titles. No features are
    pruned: L-BFGS runs on sparse vectors until an iteration improves the loss by less than ``tolerance``.
    """
    genres = coalesce_array(distinct_items("genres"))
    features = F.concat(
        F.array(*metadata_features()),
        F.transform(genres, lambda genre: trait("genre", genre)),
        F.transform(genres, lambda genre: trait("genre of type", genre, "titleType")),
    )
    labels = ratings.where(
        F.col("averageRating").between(LOWEST_RATING, HIGHEST_RATING)
    )
    subset = (
        F.when(F.col("averageRating").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    examples = materialize(
        deduplicate_by_id(titles, "tconst")
        .join(deduplicate_by_id(labels, "tconst", "averageRating"), "tconst", "left")
        .select("tconst", subset, "averageRating", features)
        .toDF("tconst", "subset", "actual_rating", "traits"),
        "examples",
    )
    # Aggregate titles with identical features into one row for weighted least squares.
    by_features = examples.where(F.col("subset") == "train").groupBy("traits")
    training = materialize(
        by_features.agg(
            F.count("*").alias("titles"), F.avg("actual_rating").alias("mean")
        ),
        "training",
    )
    if train_count := training.agg(F.sum("titles")).first()[0]:
        vectorizer = CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=_UNLIMITED
        )
        ridge = LinearRegression(
            labelCol="mean", weightCol="titles", regParam=prior_titles / train_count
        )
        ridge.setParams(
            solver="l-bfgs", standardization=False, tol=tolerance, maxIter=_UNLIMITED
        )
        examples = (
            Pipeline(stages=[vectorizer, ridge]).fit(training).transform(examples)
        )
        prediction = F.least(
            F.greatest("prediction", F.lit(LOWEST_RATING)), F.lit(HIGHEST_RATING)
        )
    else:
        prediction = F.lit(None).cast("double")
    return examples.select(
        "tconst", "subset", "actual_rating", prediction.alias("predicted_rating")
    )
