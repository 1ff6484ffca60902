"""Queries that backfill a streaming job from the updates in a folder of extracts and return the resulting table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filmstrata.layers.queries import stored_gold
from filmstrata.operators.joins import lookup_join
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import NAME_UPDATES, RATING_UPDATES, TITLE_UPDATES, Feed
from filmstrata.streaming import edits, people
from filmstrata.streaming.backfill import backfill
from filmstrata.streaming.batches import BATCH_ID_COLUMN, COMPACTED, WEEK_COLUMN
from filmstrata.workspace import ScratchFolder


def _run_backfill(
    spark: SparkSession,
    folder: str,
    start_job: Callable[..., StreamingQuery],
    *feeds: Feed
) -> None:
    histories = [Extracts(spark, folder).delivered(feed) for feed in feeds]
    backfill(start_job, histories, ScratchFolder(spark, "landing").path)


def stream_title_edit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title's edit sessions, using a 30-minute inactivity gap."""
    gold = Layer.scratch(spark, "gold")
    _run_backfill(
        spark, folder, partial(edits.start_edit_sessions, gold=gold), TITLE_UPDATES
    )
    return gold.read(edits.SESSIONS).drop(WEEK_COLUMN)


def stream_ratings_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rating updates exported within 24 hours after their title was edited or deleted."""
    gold = Layer.scratch(spark, "gold")
    _run_backfill(
        spark,
        folder,
        partial(edits.start_ratings_after_edits, gold=gold),
        TITLE_UPDATES,
        RATING_UPDATES,
    )
    return gold.read(edits.RATINGS_AFTER_EDITS).drop(COMPACTED, BATCH_ID_COLUMN)
