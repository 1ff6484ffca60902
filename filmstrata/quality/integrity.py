"""Integrity checks across rows and tables: business rules, orphaned foreign keys and fact table reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import plain_integer, to_decimal_string
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.stacking import union_by_name, value_counts
from filmstrata.sinks.tables import TableReader

_VALID_RATING_PATTERN = r"\A\+?0*(?:[1-9](?:\.[0-9]+)?|10(?:\.0+)?)\z"

# Maps each (parent table, key column) to the tables and columns that reference it.
_FOREIGN_KEYS = {
    ("title_basics", "tconst"): {
        "title_ratings": ["tconst"],
        "title_principals": ["tconst"],
        "title_akas": ["titleId"],
        "title_episode": ["tconst", "parentTconst"],
        "title_crew": ["tconst"],
        "name_basics": ["knownForTitles"],
    },
    ("name_basics", "nconst"): {
        "title_principals": ["nconst"],
        "title_crew": ["directors", "writers"],
    },
}


def _find_violations(
    df: DataFrame, id_columns: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    violated_rules = F.array(
        *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return df.select(F.explode(violated_rules).alias("rule"), *id_columns).where(
        F.col("rule").isNotNull()
    )


def rule_violations(
    titles: DataFrame, ratings: DataFrame, people: DataFrame, credits: DataFrame
) -> DataFrame:
    """Find well-formed values that violate a business rule, as (rule, tconst, nconst). Nulls are not violations.

    Pass ``averageRating`` as the raw string; as a float, 10.0000001 would round to 10 and pass the range check.
    """
    title_rules = {
        "adult_flag": ~F.col("isAdult").isin(0, 1),
        "ends_before_start": F.col("endYear") < F.col("startYear"),
        "runtime_not_positive": plain_integer("runtimeMinutes") < 1,
    }
    rating_rules = {
        "rating_range": ~to_decimal_string(ratings, "averageRating").rlike(
            _VALID_RATING_PATTERN
        ),
        "votes_not_positive": F.col("numVotes") < 1,
    }
    birth_years = deduplicate_by_id(
        people.dropna(subset="birthYear"), "nconst", "birthYear"
    )
    release_years = deduplicate_by_id(
        titles.dropna(subset="startYear"), "tconst", "startYear"
    )
    credit_years = lookup_join(
        credits.select("tconst", "nconst"), birth_years, "nconst"
    )
    credit_years = lookup_join(credit_years, release_years, "tconst", skew=credits)
    violations = [
        _find_violations(titles, ["tconst"], title_rules),
        _find_violations(ratings, ["tconst"], rating_rules),
        _find_violations(
            people,
            ["nconst"],
            {"dies_before_birth": F.col("deathYear") < F.col("birthYear")},
        ),
        _find_violations(
            credit_years,
            ["tconst", "nconst"],
            {"credited_before_birth": F.col("birthYear") > F.col("startYear")},
        ),
    ]
    return union_by_name(violations).distinct()


def orphan_ids(silver: TableReader) -> DataFrame:
    """Find title and person ids that are missing from their parent table, per referencing table and column.

    References are aggregated before the anti join to avoid skew: a hot key becomes one row per referencing column.
    """

    def find_orphans(
        table: str, key: str, references: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        counts = value_counts(
            {
                name: silver.read(name).select(*columns)
                for name, columns in references.items()
            }
        )
        parent_keys = silver.read(table).select(F.col(key).alias("value")).distinct()
        return (
            counts.join(parent_keys, "value", "anti")
            .select(*counts.columns)
            .withColumnRenamed("value", "orphan_id")
        )

    return union_by_name(
        find_orphans(table, key, references)
        for (table, key), references in _FOREIGN_KEYS.items()
    )


def reconcile_fact(fact: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Reconcile the final fact table per title type: missing titles, titles without people, and overcounted votes."""
    fact_totals = fact.groupBy("tconst").agg(
        F.count("*").alias("fact_rows"),
        F.count("nconst").alias("linked_rows"),
        F.sum("numVotes").alias("fact_votes"),
    )
    source_votes = deduplicate_by_id(ratings, "tconst", "numVotes").withColumnRenamed(
        "numVotes", "source_votes"
    )
    return (
        deduplicate_by_id(titles, "tconst", "titleType")
        .join(fact_totals, "tconst", "left")
        .join(source_votes, "tconst", "left")
        .groupBy("titleType")
        .agg(
            F.count("*").alias("titles"),
            F.count_if(F.col("fact_rows").isNull()).alias("lost_titles"),
            F.count_if(F.col("linked_rows") == 0).alias("unlinked_titles"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("fact_rows", "fact_votes", "source_votes")
            ),
        )
    )
