"""Bronze layer: one table of string columns per feed, unchanged except that missing values become null."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from filmstrata import filesystem
from filmstrata.functions.values import NULL_MARKER
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.sinks.tables import Descriptor, Layer
from filmstrata.sources.delimited import read_feed
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import CORE_FEEDS, Feed
from filmstrata.sources.lines import parse_feed_lines


def replace_missing_with_null(df: DataFrame) -> DataFrame:
    """Replace empty strings and null markers with null in all string columns, for feeds not read from text files."""
    return df.replace(["", NULL_MARKER], None)


def load_bronze(
    raw_folder: str,
    bronze: Layer,
    feeds: Sequence[Feed] = CORE_FEEDS,
    *,
    journal: Journal | None = None,
) -> None:
    """Overwrite each feed's bronze table from its raw file. A feed fails to load if its header is missing a column."""

    def load_feed(feed: Feed) -> None:
        bronze.write(
            feed.table,
            read_feed(bronze.spark, filesystem.join(raw_folder, feed.file_name), feed),
        )

    run_steps(
        bronze.spark,
        {f"bronze.{feed.table}": partial(load_feed, feed) for feed in feeds},
        journal,
    )


def load_bronze_from_lines(lines: DataFrame, bronze: Layer, feed: Feed) -> DataFrame:
    """Load a feed's files into one table, recording each row's source file. Headers may differ between files."""
    return bronze.write(feed.table, parse_feed_lines(lines, feed))


def attach_extracts(
    extracts: Extracts, bronze: Layer, feeds: Sequence[Feed] = CORE_FEEDS
) -> None:
    """Register Parquet extracts as bronze tables in place, without copying the data."""
    for feed in feeds:
        bronze.attach(
            feed.table,
            extracts.path(feed.table),
            Descriptor(extracts.delivered(feed).schema),
        )
