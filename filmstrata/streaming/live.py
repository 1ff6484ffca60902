"""Run the streaming jobs against an existing lakehouse, reading Parquet files from ``<landing_dir>/<feed>``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmstrata import filesystem
from filmstrata.sinks.tables import Layer
from filmstrata.sources.feeds import (
    NAME_UPDATES,
    RATING_UPDATES,
    TITLE_BASICS,
    TITLE_UPDATES,
    Feed,
)
from filmstrata.streaming import edits, people, ratings

# Each job is named after its target table.
STREAM_JOBS = (
    ratings.UPDATE_LOG,
    ratings.LIVE_FACT,
    ratings.DAILY_ACTIVITY,
    ratings.SURGES,
    edits.SESSIONS,
    edits.RATINGS_AFTER_EDITS,
    people.PEOPLE_FACT,
)


def start_stream_job(
    job: str,
    landing_dir: str,
    silver: Layer,
    gold: Layer,
    interval: str | None = None,
    max_batch_bytes: int | None = None,
) -> StreamingQuery:
    """Start one of ``STREAM_JOBS``, or resume it from its checkpoint.

    If ``max_batch_bytes`` is set, a backlog is split into batches of roughly that size per feed.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )

    def read_stream(feed: Feed) -> DataFrame:
        reader = gold.spark.readStream.schema(feed.delivered_schema).options(
            **rate_limit_options
        )
        return reader.parquet(filesystem.join(landing_dir, feed.table))

    match job:
        case ratings.UPDATE_LOG:
            return ratings.start_ratings_ingest(
                read_stream(RATING_UPDATES), silver, interval=interval
            )
        case ratings.LIVE_FACT:
            ratings.store_live_fact(silver, gold)
            return ratings.start_fact_upsert(
                read_stream(RATING_UPDATES), gold, interval=interval
            )
        case ratings.DAILY_ACTIVITY:
            titles = silver.read(TITLE_BASICS.table)
            return ratings.start_daily_genre_activity(
                read_stream(RATING_UPDATES), titles, gold, interval=interval
            )
        case ratings.SURGES:
            return ratings.start_vote_surges(
                read_stream(RATING_UPDATES), gold, interval=interval
            )
        case edits.SESSIONS:
            return edits.start_edit_sessions(
                read_stream(TITLE_UPDATES), gold, interval=interval
            )
        case edits.RATINGS_AFTER_EDITS:
            changes = read_stream(TITLE_UPDATES)
            updates = read_stream(RATING_UPDATES)
            return edits.start_ratings_after_edits(
                changes, updates, gold, interval=interval
            )
        case people.PEOPLE_FACT:
            people.store_people(silver, gold)
            return people.start_people_changes(
                read_stream(NAME_UPDATES), gold, interval=interval
            )
    raise ValueError(f"unknown streaming job {job!r}; choose from {list(STREAM_JOBS)}")
