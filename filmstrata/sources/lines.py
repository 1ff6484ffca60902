"""Read raw files into a table with one row per line, and parse each file using its own header."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmstrata import filesystem
from filmstrata.functions.values import present
from filmstrata.operators.joins import lookup_join
from filmstrata.sinks.files import copy_files, list_files
from filmstrata.sources.feeds import Feed
from filmstrata.workspace import ScratchFolder, materialize

LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
FEED_SUFFIX = ".tsv"

# Matches the hidden paths that Spark's file readers skip.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"


def _read_numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read file blocks in parallel and number their lines, offsetting each block by the preceding line count.

    Lines are materialized with their block metadata because another scan might split the files differently.
    """
    block_keys = ["file_path", "file_block_start"]
    raw_lines = spark.read.text(root, lineSep="\n", recursiveFileLookup=True).select(
        *(f"_metadata.{name}" for name in block_keys),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = materialize(raw_lines, "lines")
    # Spark returns the path as a URI with literal plus signs, which must not be decoded as spaces.
    path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    running_count = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    block_offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last"))
        .select(
            *block_keys,
            get_relative_path(path, root).alias("path"),
            (running_count - F.col("last")).alias("shift"),
        )
    )
    joined = lookup_join(lines, materialize(block_offsets, "blocks"), block_keys)
    return joined.select("path", F.col("place") + F.col("shift"), "value").toDF(
        "file_path", "line_no", "line_text"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under ``folder`` as lines numbered from 1 per file, dropping any byte order mark.

    Feed files that Spark would skip due to a leading ``_`` or ``.`` are read from renamed copies.
    """
    root = filesystem.qualify_path(spark, folder)
    lines = _read_numbered_lines(spark, root)
    hidden_files = list_files(spark, root).where(
        is_feed_file(parts=True) & F.col("file_path").rlike(_HIDDEN_PATH_PATTERN)
    )
    if hidden_files.isEmpty():
        return lines
    staging_path = ScratchFolder(spark, "hidden_files").path
    copy_files(
        hidden_files,
        root,
        F.concat(F.lit(f"{staging_path}/x"), F.regexp_replace("file_path", "/", "/x")),
    )
    original_path = F.regexp_replace("file_path", r"(\A|/)x", "$1")
    return lines.union(
        _read_numbered_lines(spark, staging_path).withColumn("file_path", original_path)
    )


def get_relative_path(path: Column | str, folder: str) -> Column:
    return F.substr(path, F.lit(len(folder) + 2))


def file_name(*, parts: bool = False) -> Column:
    """Return the base name of ``file_path``. With ``parts``, files in a ``.tsv`` folder use the folder's name."""
    basename = F.substring_index("file_path", "/", -1)
    parent = F.split_part("file_path", F.lit("/"), F.lit(-2))
    return (
        F.when(parent.endswith(FEED_SUFFIX), parent).otherwise(basename)
        if parts
        else basename
    )


def is_feed_file(*, parts: bool = False) -> Column:
    """Match any ``.tsv`` file. With ``parts``, also match files in a ``.tsv`` folder, except markers and checksums."""
    is_tsv_file = F.col("file_path").endswith(FEED_SUFFIX)
    is_part_file = file_name(parts=True).endswith(FEED_SUFFIX) & ~file_name().rlike(
        _HIDDEN_PATH_PATTERN
    )
    return is_tsv_file | is_part_file if parts else is_tsv_file


def fields(text: Column | str) -> Column:
    return F.split(text, "\t")


def _strip_carriage_return(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header``, stripping any byte order mark and trailing carriage return."""
    first_line = _strip_carriage_return(F.min_by("line_text", "line_no"))
    return lines.groupBy("file_path").agg(
        F.min("line_no").alias("header_no"),
        F.regexp_replace(first_line, r"\A\uFEFF", "").alias("header"),
    )


def get_data_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Return the lines after each header, joined to ``file_headers``, with line endings stripped in ``text``.

    The headers are materialized first so that Spark knows their actual size. The lines are then shuffled
    only if the headers are too large to broadcast.
    """
    return (
        lookup_join(lines, materialize(file_headers, "headers"), "file_path")
        .where(F.col("line_no") > F.col("header_no"))
        .withColumn("text", _strip_carriage_return(F.col("line_text")))
    )


def parse_feed_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse all files of ``feed`` into its declared columns, using each file's own header.

    Columns missing from the header or from a short line are null. Empty lines and
    repeated headers are skipped.
    """
    lines = lines.where(file_name() == feed.file_name)
    column_indices = F.array(
        *(
            F.array_position(fields("header"), name).cast("int") - 1
            for name in feed.columns
        )
    )
    records = (
        get_data_lines(lines, headers(lines).withColumn("places", column_indices))
        .where((F.col("text") != "") & (F.col("text") != F.col("header")))
        .select("file_path", "places", fields("text").alias("fields"))
    )
    values = [
        present(F.get("fields", F.col("places")[i])).alias(name)
        for i, name in enumerate(feed.columns)
    ]
    return records.select("file_path", *values)
