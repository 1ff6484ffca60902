"""Deduplication operators. All use map-side aggregation, so duplicates never overload a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_by_id(df: DataFrame, id_column: str, *columns: str) -> DataFrame:
    """Return one row per id with ``columns`` (default: all), assuming rows that share an id are identical."""
    return (df.select(id_column, *columns) if columns else df).dropDuplicates(
        [id_column]
    )


def latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with nulls sorting before any value."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest = df.groupBy(*key_columns).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order)).alias("_latest")
    )
    return latest.select(*key_columns, "_latest.*").select(*df.columns)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def most_complete_per_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the row with the fewest nulls per key, with counts of ``source_rows`` and distinct ``versions``.

    Ties are broken by the greatest values, so the choice is independent of row order and duplicates.
    """
    value_columns = [name for name in df.columns if name not in key_columns]
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in value_columns)
    deduplicated = (
        count_duplicates(df)
        .groupBy(*key_columns)
        .agg(
            F.max(F.struct(non_null_count.alias("_filled"), *value_columns)).alias(
                "_kept"
            ),
            F.sum("copies").alias("source_rows"),
            F.count("*").alias("versions"),
        )
    )
    return deduplicated.select(*key_columns, "_kept.*", "source_rows", "versions").drop(
        "_filled"
    )
