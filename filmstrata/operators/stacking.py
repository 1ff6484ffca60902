"""Reporting helpers that union tables or unpivot columns into rows."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import LIST, distinct_items


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all ``tables``, adding ``table_name`` as the first column."""
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )


def aggregate_per_column(
    df: DataFrame, columns: Iterable[str], measures: Callable[[str], Iterable[Column]]
) -> DataFrame:
    """Return one row of aggregate ``measures`` for each of ``columns``, computed in a single pass over ``df``."""
    records = (
        F.struct(F.lit(name).alias("column_name"), *measures(name)) for name in columns
    )
    return df.agg(F.array(*records).alias("records")).select(F.inline("records"))


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count ``source_rows`` per ``value`` of each string column, or per non-empty element of each array column."""

    def select_values(table: str, column: str, data_type: str) -> DataFrame:
        value = (
            F.explode_outer(distinct_items(column))
            if data_type == LIST
            else F.col(column)
        )
        return (
            tables[table]
            .select(F.lit(table), F.lit(column), value)
            .toDF("table_name", "column_name", "value")
        )

    unpivoted = union_by_name(
        select_values(table, *column)
        for table, df in tables.items()
        for column in df.dtypes
    ).dropna()
    return unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("source_rows"))
