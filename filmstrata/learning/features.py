"""Title features and the train/test split shared by the models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmstrata.functions.values import plain_integer


def is_held_out() -> Column:
    """Flag about 20% of titles as the test set, selected by id so the split is the same for every run and model."""
    return F.right("tconst", F.lit(1)).isin("0", "1")


def trait(name: str, *values: Column | str) -> Column:
    """Encode a categorical feature as a string, such as ``decade|199``. Missing values form their own category."""
    return F.concat_ws("|", F.lit(name), *values)


def metadata_features() -> list[Column]:
    """Return categorical features for a title's type, decade, log-scale runtime bucket and adult flag."""
    runtime_bucket = F.floor(2 * F.log2(plain_integer("runtimeMinutes")))
    return [
        trait("type", "titleType"),
        trait("decade", F.floor(F.col("startYear") / 10)),
        trait("length", runtime_bucket),
        trait("adult", "isAdult"),
    ]
