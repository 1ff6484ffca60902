"""Silver layer: bronze rows with numeric columns cast and lists split into arrays. The load requires no shuffle."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.json_text import json_strings
from filmstrata.functions.values import plain_decimal, to_decimal_string
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.sinks.tables import Layer, TableReader
from filmstrata.sources.feeds import CORE_FEEDS, Feed


def load_silver(
    bronze: TableReader,
    silver: Layer,
    feeds: Sequence[Feed] = CORE_FEEDS,
    *,
    strict: bool = False,
    journal: Journal | None = None,
) -> None:
    """Overwrite each feed's silver table. Invalid numbers become null.

    With ``strict``, an invalid number fails the job instead, before the feed's existing table is modified.
    """

    def load_feed(feed: Feed) -> None:
        df = bronze.read(feed.table)
        if strict:
            feed.check_numbers(df)
        silver.write(feed.table, feed.typed(df))

    run_steps(
        silver.spark,
        {f"silver.{feed.table}": partial(load_feed, feed) for feed in feeds},
        journal,
    )


def explode_credit_characters(credits: DataFrame) -> DataFrame:
    """Explode each credit's JSON array of characters to one row per character played."""
    exploded = credits.select(
        "tconst", "ordering", "nconst", F.posexplode(json_strings(F.col("characters")))
    )
    return exploded.select(
        "tconst",
        "ordering",
        "nconst",
        (F.col("pos") + 1).alias("character_no"),
        F.col("col").alias("character_name"),
    ).distinct()


def with_raw_rating_text(ratings: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Return silver ``ratings`` with ``averageRating`` as a string, keeping all source digits unless an update changed it."""
    raw_text = to_decimal_string(raw_ratings, "averageRating")
    text_lookup = raw_ratings.select(
        "tconst",
        plain_decimal("averageRating").alias("averageRating"),
        raw_text.alias("written"),
    )
    joined = ratings.join(
        deduplicate_by_id(text_lookup, "tconst"), ["tconst", "averageRating"], "left"
    )
    rating_text = F.coalesce("written", to_decimal_string(ratings, "averageRating"))
    return joined.withColumn("averageRating", rating_text).select(*ratings.columns)
