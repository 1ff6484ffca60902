"""Approximate distinct counts using HyperLogLog sketches, which are built per task and can be stored and merged."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import distinct_items
from filmstrata.layers.bronze import replace_missing_with_null
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.stacking import aggregate_per_column, union_tables

# 2^14 registers: 8 kB per sketch and a standard error of 0.8%.
_PRECISION = 14


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return present and missing counts, maximum length and approximate distinct count for each string column."""

    def compute_lengths_and_hashes(df: DataFrame) -> DataFrame:
        # Sketch aggregates run outside whole-stage codegen, so process the strings before aggregating.
        return replace_missing_with_null(df).selectExpr(
            *(f"length(`{name}`) AS `{name}_length`" for name in df.columns),
            *(
                f"if(`{name}` IS NULL, NULL, xxhash64(`{name}`)) AS `{name}_hash`"
                for name in df.columns
            ),
        )

    def build_metrics(name: str) -> list[Column]:
        return [
            F.expr(f"count(`{name}_length`) AS present_values"),
            F.expr(f"count(*) - count(`{name}_length`) AS missing_values"),
            F.expr(f"max(`{name}_length`) AS max_length"),
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg(`{name}_hash`, {_PRECISION})) AS distinct_estimate"
            ),
        ]

    return union_tables(
        {
            name: aggregate_per_column(
                compute_lengths_and_hashes(df), df.columns, build_metrics
            )
            for name, df in tables.items()
        }
    )


def people_sketches(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the credited people for each genre and year."""
    valid_titles = deduplicate_by_id(
        titles.dropna(subset=["startYear", "genres"]), "tconst", "startYear", "genres"
    )
    people = credits.dropna(subset="nconst").select(
        "tconst", F.xxhash64("nconst").alias("person")
    )
    return (
        lookup_join(
            people,
            valid_titles.withColumn("genres", distinct_items("genres")),
            "tconst",
        )
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", "startYear")
        .agg(F.hll_sketch_agg("person", _PRECISION).alias("people"))
    )


def estimate_distinct_people(sketches: DataFrame) -> DataFrame:
    """Estimate distinct people per genre and year from the sketches, plus per-genre totals with a null year."""
    genre_totals = sketches.groupBy("genre").agg(
        F.hll_union_agg("people").alias("people")
    )
    all_sketches = sketches.unionByName(genre_totals, allowMissingColumns=True)
    return all_sketches.select(
        "genre", "startYear", F.hll_sketch_estimate("people").alias("people_estimate")
    )
