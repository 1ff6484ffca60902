"""Tests for the tables written by the data quality jobs. Their reports are compared with reference SQL elsewhere."""

from filmstrata.definitions import load_sql
from filmstrata.layers.bronze import attach_extracts
from filmstrata.quality.audit import FILE_CHECKS, audit
from filmstrata.quality.queries import dq_audit
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import CORE_FEEDS
from filmstrata.sources.lines import LINES_SCHEMA
from tests.comparison import connect
from tests.support import bag, create_df


def build_bronze_layer(extracts: Extracts) -> Layer:
    bronze = Layer.scratch(extracts.spark, "bronze")
    attach_extracts(extracts, bronze)
    return bronze


def test_audit_counts_findings_per_check(spark, odd):
    def count_rows(query_name: str, condition: str = "true") -> int:
        return len(
            connect(odd.folder)
            .sql(load_sql("quality", query_name))
            .filter(condition)
            .fetchall()
        )

    unfiltered_checks = [
        "malformed_lines",
        "rule_violations",
        "orphan_ids",
        "duplicate_title_candidates",
        "spelling_variants",
    ]
    assert dict(dq_audit(spark, odd.folder).collect()) == {
        name: count_rows(name) for name in unfiltered_checks
    } | {
        "crew_mismatches": count_rows("crew_mismatches"),
        "header_faults": count_rows("header_findings", "status <> 'ok'"),
        "repeated_credits": count_rows("credit_copies", "copies > 1"),
        "conflicting_akas": count_rows("one_aka_per_key", "versions > 1"),
    }


def test_audit_checks_each_part_file_of_multipart_feed(spark, odd, layer):
    parts = {
        "part-0": ["tconst\tdirectors\twriters", "tt1\tnm1"],
        "part-1": ["tconst\tdirectors", "tt1\tnm1"],
    }
    lines = [
        (f"title.crew.tsv/{name}", *line)
        for name, part in parts.items()
        for line in enumerate(part, 1)
    ]
    audit(create_df(spark, LINES_SCHEMA, lines), odd, layer, FILE_CHECKS)
    assert bag(layer.read("header_faults")) == bag(
        [("title.crew.tsv/part-1", "writers", 3, None, "missing")]
    )
    assert bag(layer.read("malformed_lines").select("file_path", "line_no")) == bag(
        [("title.crew.tsv/part-0", 2)]
    )
