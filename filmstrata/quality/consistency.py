"""Consistency checks: spelling variants, crew feed versus credits, and gold versus serving."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.layers.serving import SERVED_TABLES
from filmstrata.marts.grain import CREW_ROLES, explode_crew_roles
from filmstrata.operators.stacking import union_by_name, union_tables, value_counts
from filmstrata.sinks.tables import TableReader

# Columns whose values or array elements should come from a small set of categories.
_CATEGORICAL_COLUMNS = {
    "title_basics": ["titleType", "genres"],
    "name_basics": ["primaryProfession"],
    "title_principals": ["category"],
    "title_akas": ["region", "language", "types"],
}


def spelling_variants(silver: TableReader) -> DataFrame:
    """Find values that differ from their most frequent spelling (``usual_value``) only in case or surrounding spaces.

    All jobs compare strings exactly, so each variant in a column counts as a separate genre, profession or region.
    """
    variant_window = Window.partitionBy(
        "table_name", "column_name", F.lower(F.trim("value"))
    )
    most_frequent = F.first("value").over(
        variant_window.orderBy(F.desc("source_rows"), "value")
    )
    counts = value_counts(
        {
            table: silver.read(table).select(*columns)
            for table, columns in _CATEGORICAL_COLUMNS.items()
        }
    )
    return counts.withColumn("usual_value", most_frequent).where(
        F.col("value") != F.col("usual_value")
    )


def crew_mismatches(crew: DataFrame, credits: DataFrame) -> DataFrame:
    """Find each title's directors and writers in the crew feed or credits but not both; ``only_in`` says which."""
    key_columns = ["tconst", "crew_role", "nconst"]
    crew_credits = credits.where(F.col("category").isin(*CREW_ROLES)).withColumnRenamed(
        "category", "crew_role"
    )
    sources = [
        explode_crew_roles(crew).select(*key_columns, F.lit(True).alias("listed")),
        crew_credits.dropna(subset="nconst").select(
            *key_columns, F.lit(False).alias("listed")
        ),
    ]
    return (
        union_by_name(sources)
        .groupBy(*key_columns)
        .agg(
            F.bool_or("listed").alias("listed"),
            F.bool_or(~F.col("listed")).alias("credited"),
        )
        .where(F.col("listed") != F.col("credited"))
        .select(
            *key_columns,
            F.when(F.col("listed"), "title_crew")
            .otherwise("title_principals")
            .alias("only_in")
        )
    )


def check_serving_parity(
    gold: TableReader,
    target: TableReader,
    tables: Collection[str] = tuple(SERVED_TABLES),
) -> DataFrame:
    """Check that each serving table has the same rows as its gold table, regardless of ordering or partitioning.

    The checksum adds the gold row hashes and subtracts the serving row hashes, which avoids shuffling the rows.
    """

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        digest = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast(
            "decimal(28,0)"
        )
        return df.select(F.lit(sign).alias("sign"), (digest * sign).alias("digest"))

    def compare_table(name: str) -> DataFrame:
        conform = SERVED_TABLES[name].conform
        signed_hashes = hash_rows(conform(gold.read(name)), 1).unionByName(
            hash_rows(conform(target.read(name)), -1)
        )
        return signed_hashes.agg(
            F.count_if(F.col("sign") > 0).alias("gold_rows"),
            F.count_if(F.col("sign") < 0).alias("served_rows"),
            (F.zeroifnull(F.sum("digest")) == 0).alias("same_rows"),
        )

    return union_tables({name: compare_table(name) for name in tables})
