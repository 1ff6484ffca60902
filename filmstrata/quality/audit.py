"""Run all data quality checks that report findings, store the results, and count them for alerting."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.layers.reports import row_counts
from filmstrata.layers.silver import with_raw_rating_text
from filmstrata.operators.dedup import count_duplicates
from filmstrata.plans.journal import run_steps
from filmstrata.quality import consistency, duplicates, files, integrity
from filmstrata.sinks.tables import Layer, TableReader
from filmstrata.sources.feeds import FILE_FEEDS, TITLE_RATINGS

SilverCheck = Callable[[TableReader], DataFrame]


def _bind_check_to_tables(check: Callable[..., DataFrame], *tables: str) -> SilverCheck:
    return lambda silver: check(*map(silver.read, tables))


def _find_header_errors(lines: DataFrame) -> DataFrame:
    return (
        files.check_headers(lines, FILE_FEEDS, parts=True)
        .where(F.col("status") != "ok")
        .drop("file_ok")
    )


def _find_duplicate_credits(credits: DataFrame) -> DataFrame:
    return count_duplicates(credits).where(F.col("copies") > 1)


def _find_conflicting_akas(akas: DataFrame) -> DataFrame:
    return duplicates.one_aka_per_key(akas).where(F.col("versions") > 1)


FILE_CHECKS = {
    "header_faults": _find_header_errors,
    "malformed_lines": partial(files.malformed_lines, parts=True),
}
SILVER_CHECKS: dict[str, SilverCheck] = {
    "rule_violations": _bind_check_to_tables(
        integrity.rule_violations,
        "title_basics",
        "title_ratings",
        "name_basics",
        "title_principals",
    ),
    "orphan_ids": integrity.orphan_ids,
    "repeated_credits": _bind_check_to_tables(
        _find_duplicate_credits, "title_principals"
    ),
    "conflicting_akas": _bind_check_to_tables(_find_conflicting_akas, "title_akas"),
    "duplicate_title_candidates": _bind_check_to_tables(
        duplicates.duplicate_title_candidates, "title_basics"
    ),
    "spelling_variants": consistency.spelling_variants,
    "crew_mismatches": _bind_check_to_tables(
        consistency.crew_mismatches, "title_crew", "title_principals"
    ),
}
CHECKS = (*FILE_CHECKS, *SILVER_CHECKS)


@dataclass(frozen=True)
class _TablesWithRawRatings:
    silver: TableReader
    delivered: DataFrame

    def read(self, table: str) -> DataFrame:
        df = self.silver.read(table)
        return (
            with_raw_rating_text(df, self.delivered)
            if table == TITLE_RATINGS.table
            else df
        )


def audit(
    lines: DataFrame | None,
    silver: TableReader,
    findings_layer: Layer,
    checks: Collection[str] = CHECKS,
    *,
    delivered_ratings: DataFrame | None = None,
) -> DataFrame:
    """Write each check's findings to a table and return the number of findings per check.

    ``lines`` is only required for file checks. Pass ``delivered_ratings`` to validate ratings at full precision.
    """
    if unknown_checks := sorted(set(checks) - set(CHECKS)):
        raise ValueError(f"unknown checks {unknown_checks}")
    if delivered_ratings is not None:
        silver = _TablesWithRawRatings(silver, delivered_ratings)

    def run_check(name: str) -> None:
        findings_layer.write(
            name,
            (
                FILE_CHECKS[name](lines)
                if name in FILE_CHECKS
                else SILVER_CHECKS[name](silver)
            ),
        )

    run_steps(
        findings_layer.spark,
        {f"quality.{name}": partial(run_check, name) for name in checks},
        None,
    )
    return row_counts(findings_layer, checks).toDF("check_name", "findings")
