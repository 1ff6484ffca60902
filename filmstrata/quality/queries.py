"""Data quality jobs that each run on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.functions.values import TEXT
from filmstrata.layers.bronze import attach_extracts
from filmstrata.layers.gold import final_fact
from filmstrata.layers.queries import stored_gold
from filmstrata.layers.serving import SERVED_TABLES, load_serving
from filmstrata.operators.dedup import count_duplicates
from filmstrata.quality import consistency, files, integrity, timeliness
from filmstrata.quality.audit import audit
from filmstrata.sinks.tables import Layer
from filmstrata.sinks.targets import ParquetTarget
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import TITLE_BASICS, TITLE_RATINGS


def _build_bronze_layer(spark: SparkSession, folder: str) -> Layer:
    bronze = Layer.scratch(spark, "bronze")
    attach_extracts(Extracts(spark, folder), bronze)
    return bronze


def dq_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the header of every feed file for missing, reordered and extra columns."""
    return files.check_headers(Extracts(spark, folder).lines)


def dq_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine source lines that are empty, repeat the header or have the wrong field count."""
    malformed = files.malformed_lines(Extracts(spark, folder).lines)
    return Layer.scratch(spark, "quality").write("quarantined_lines", malformed)


def dq_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find business rule violations, such as a series that ends before it starts."""
    extracts = Extracts(spark, folder)
    ratings = TITLE_RATINGS.with_types(averageRating=TEXT).typed(
        extracts.delivered(TITLE_RATINGS)
    )
    return integrity.rule_violations(
        extracts.titles, ratings, extracts.people, extracts.credits
    )


def dq_dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate identical credits and count the occurrences of each."""
    return count_duplicates(Extracts(spark, folder).credits)


def dq_orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find references to nonexistent titles and people, which joins would silently drop."""
    return integrity.orphan_ids(Extracts(spark, folder))


def dq_gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the final fact table with its sources, per title type."""
    extracts = Extracts(spark, folder)
    input_tables = ("fact_title_related", "fact_people_related", "dim_titles")
    fact = final_fact(
        *map(stored_gold(spark, folder, *input_tables).read, input_tables)
    )
    return integrity.reconcile_fact(fact, extracts.titles, extracts.ratings)


def dq_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find genres, professions, regions and other categorical values that have a more frequent spelling."""
    return consistency.spelling_variants(Extracts(spark, folder))


def dq_crew_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find directors and writers that differ between the crew feed and the credits."""
    extracts = Extracts(spark, folder)
    return consistency.crew_mismatches(extracts.crew, extracts.credits)


def dq_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise late and duplicate deliveries per update feed and arrival date."""
    extracts = Extracts(spark, folder)
    return timeliness.summarise_delivery_delays(
        extracts.rating_updates, extracts.title_updates
    )


def dq_serving_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Load gold and serving, then compare every serving table with its source by row count and checksum."""
    gold = stored_gold(spark, folder, *SERVED_TABLES)
    target = ParquetTarget(Layer.scratch(spark, "serving"))
    load_serving(gold, target)
    return consistency.check_serving_parity(gold, target)


def dq_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Store the findings of all checks on files and silver tables, and count them per check."""
    extracts = Extracts(spark, folder)
    findings_layer = Layer.scratch(spark, "quality")
    return audit(
        extracts.lines,
        extracts,
        findings_layer,
        delivered_ratings=extracts.delivered(TITLE_RATINGS),
    )
