"""Structural checks on source files, run before relying on any of their values.

With ``parts=True``, each part file in a ``.tsv`` folder is validated against the feed matching the folder name.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.sources.feeds import CORE_FEEDS, Feed
from filmstrata.sources.lines import (
    get_data_lines,
    fields,
    file_name,
    headers,
    is_feed_file,
)


def check_headers(
    lines: DataFrame, feeds: Sequence[Feed] = CORE_FEEDS, *, parts: bool = False
) -> DataFrame:
    """Compare the header of each feed file with its feed's declared columns.

    A declared column is ``ok``, ``reordered`` or ``missing``. Any other header field, including a duplicate
    column name, is ``extra``. ``file_ok`` is true if the header matches the declared columns exactly.
    """
    file_names = [feed.file_name for feed in feeds]
    columns_by_file = F.map_from_arrays(
        F.lit(file_names), F.array(*(F.lit(list(feed.columns)) for feed in feeds))
    )
    header_df = headers(lines.where(file_name(parts=parts).isin(file_names))).select(
        "file_path",
        columns_by_file[file_name(parts=parts)].alias("declared"),
        fields("header").alias("found"),
    )

    def build_finding(
        name: Column, expected_position: Column, found_position: Column
    ) -> Column:
        return F.struct(
            name.alias("column_name"),
            expected_position.cast("int").alias("expected_position"),
            found_position.cast("int").alias("found_position"),
        )

    def check_declared(name: Column, index: Column) -> Column:
        position = F.array_position("found", name)
        return build_finding(name, index + 1, F.when(position > 0, position))

    def check_extra(name: Column, index: Column) -> Column:
        is_declared = F.array_contains("declared", name) & (
            F.array_position("found", name) == index + 1
        )
        return F.when(~is_declared, build_finding(name, F.lit(None), index + 1))

    findings = F.concat(
        F.transform("declared", check_declared),
        F.array_compact(F.transform("found", check_extra)),
    )
    status = (
        F.when(F.col("expected_position").isNull(), "extra")
        .when(F.col("found_position").isNull(), "missing")
        .when(F.col("found_position") == F.col("expected_position"), "ok")
        .otherwise("reordered")
    )
    return header_df.select(
        "file_path",
        F.inline(findings),
        (F.col("declared") == F.col("found")).alias("file_ok"),
    ).select(
        "file_path",
        "column_name",
        "expected_position",
        "found_position",
        status.alias("status"),
        "file_ok",
    )


def malformed_lines(lines: DataFrame, *, parts: bool = False) -> DataFrame:
    """Find lines in feed files that are empty, repeat the header, or do not match the header's field count."""
    lines = lines.where(is_feed_file(parts=parts))
    file_headers = headers(lines).withColumn(
        "expected_fields", F.array_size(fields("header"))
    )
    reason = (
        F.when(F.col("text") == "", "empty_line")
        .when(F.col("text") == F.col("header"), "repeated_header")
        .when(F.col("found_fields") < F.col("expected_fields"), "too_few_fields")
        .when(F.col("found_fields") > F.col("expected_fields"), "too_many_fields")
    )
    return (
        get_data_lines(lines, file_headers)
        .withColumn(
            "found_fields",
            F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\t"))) + 1,
        )
        .select(
            "file_path",
            "line_no",
            reason.alias("reason"),
            "expected_fields",
            "found_fields",
            "line_text",
        )
        .where(F.col("reason").isNotNull())
    )
