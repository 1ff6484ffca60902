"""Predict genres with naive Bayes. The model has a row per word and person, so it is a DataFrame applied by join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import distinct_items, coalesce_array
from filmstrata.learning.features import metadata_features, is_held_out, trait
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.ranking import number_rows
from filmstrata.workspace import materialize

# Each model row holds the weights for one block of genres. The common genres all fit in the first block.
_BLOCK_SIZE = 32
_WEIGHT_COLUMNS = [f"weight_{slot}" for slot in range(_BLOCK_SIZE)]
# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000
# Bias feature present on every title. Its weights are the log priors.
_ANY_TITLE = 0


def _build_examples(titles: DataFrame) -> DataFrame:
    """Return each title's ``subset`` and title-level ``traits``. ``genres`` is null outside the training set."""
    genres = coalesce_array(distinct_items("genres"))
    subset = (
        F.when(F.array_size(genres) == 0, "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    words = distinct_items(
        F.split(
            F.lower(F.concat_ws(" ", "primaryTitle", "originalTitle")),
            r"[^\p{L}\p{M}\p{N}]+",
        )
    )
    # Type, decade and runtime are not independent, so combine them into one feature.
    metadata_feature = trait("description", *metadata_features())
    return deduplicate_by_id(titles, "tconst").select(
        "tconst",
        subset.alias("subset"),
        F.when(subset == "train", genres).alias("genres"),
        F.concat(F.array(metadata_feature), words).alias("traits"),
    )


def _extract_features(examples: DataFrame, credits: DataFrame) -> DataFrame:
    """Return one row per title and feature (word, metadata or person), with the feature hash in ``trait``."""
    labels = examples.drop("traits")
    title_people = credits.select("tconst", "nconst").dropna()
    person_features = lookup_join(
        title_people, labels, "tconst", distinct=True
    ).withColumn("trait", trait("person", "nconst"))
    title_features = examples.withColumn("trait", F.explode("traits"))
    columns = [*labels.columns, F.xxhash64("trait").alias("trait")]
    return title_features.select(*columns).union(person_features.select(*columns))


def _compute_genre_priors(examples: DataFrame) -> DataFrame:
    """Compute the ``prior`` of each training genre and index the genres from 0 by descending frequency."""
    genre_counts = (
        examples.select(F.explode("genres").alias("genre")).groupBy("genre").count()
    )
    prior = F.col("count") / examples.agg(F.sum(F.array_size("genres"))).scalar()
    priors = genre_counts.select(
        "genre", prior.alias("prior"), (-F.col("count")).alias("rarity")
    )
    return number_rows(priors, ["rarity", "genre"], "genre_no", first=0).drop("rarity")


def _fit_feature_weights(
    training: DataFrame, priors: DataFrame, smoothing: float
) -> DataFrame:
    """Compute genre weights for each feature and ``block`` of genres. Unobserved pairs have a null weight."""
    observed = training.select("trait", F.explode("genres").alias("genre"))
    counts = lookup_join(
        observed.groupBy("trait", "genre").count(), priors, "genre", skew=observed
    )
    weights = counts.select(
        "trait",
        "genre_no",
        F.log1p(F.col("count") / (smoothing * F.col("prior"))).alias("weight"),
    )
    weights = weights.union(
        priors.select(F.lit(_ANY_TITLE), "genre_no", F.log("prior"))
    )
    genre_no = F.col("genre_no")
    scaled_weight = (F.col("weight") * _WEIGHT_SCALE).cast("long")
    return weights.groupBy("trait", F.floor(genre_no / _BLOCK_SIZE).alias("block")).agg(
        *(
            F.max(F.when(genre_no % _BLOCK_SIZE == slot, scaled_weight)).alias(name)
            for slot, name in enumerate(_WEIGHT_COLUMNS)
        )
    )


def predict_genres(
    titles: DataFrame, credits: DataFrame, smoothing: float = 20.0
) -> DataFrame:
    """Predict the most likely genre for held-out titles (``test``) and titles without genres (``unlabelled``).

    Each feature's genre counts are smoothed with ``smoothing`` pseudo-counts, distributed by the genre priors.
    Unobserved feature-genre pairs then contribute the same to every score, so only observed pairs need a weight.
    """
    examples = materialize(_build_examples(titles), "examples")
    features = materialize(_extract_features(examples, credits), "traits")
    priors = _compute_genre_priors(examples)
    is_training = F.col("subset") == "train"
    title_keys = ["tconst", "subset"]
    model = _fit_feature_weights(features.where(is_training), priors, smoothing)

    to_score = (
        features.select(*title_keys, "trait")
        .union(examples.select(*title_keys, F.lit(_ANY_TITLE)))
        .where(~is_training)
    )
    top_score = F.array_max("scores")
    top_genre = F.col("block") * _BLOCK_SIZE + F.array_position("scores", top_score) - 1
    predictions = (
        lookup_join(to_score, model, "trait", "left")
        .groupBy(*title_keys, "block")
        .agg(F.array(*map(F.sum, _WEIGHT_COLUMNS)).alias("scores"))
        .groupBy(*title_keys)
        .agg(F.max_by(top_genre, F.struct(top_score, -top_genre)).alias("genre_no"))
    )
    return lookup_join(predictions, priors, "genre_no", "left").select(
        *title_keys, F.col("genre").alias("predicted_genre")
    )
