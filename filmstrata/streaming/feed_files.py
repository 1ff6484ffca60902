"""Ingest feed files into bronze and silver as they land. Spark's file sink commits each file exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from filmstrata.sinks.tables import Layer
from filmstrata.sources.delimited import stream_feed
from filmstrata.sources.feeds import Feed
from filmstrata.streaming.batches import build_checkpointed_writer


def _start_append_stream(
    stream: DataFrame, layer: Layer, table: str, interval: str | None
) -> StreamingQuery:
    if not layer.has(table):
        layer.create(table, stream.schema, streamed=True)
    descriptor = layer.descriptor(table)
    # Readers of a file sink directory see only the files that the stream committed.
    if descriptor is None or "streamed" not in descriptor.properties:
        raise ValueError(
            f"{layer.sql_name(table)} was loaded in a batch; streaming into it would hide its rows"
        )
    writer = (
        build_checkpointed_writer(stream, layer, table, interval)
        .format("parquet")
        .option("compression", "snappy")
    )
    return writer.start(layer.location(table))


def start_bronze_ingest(
    landing_dir: str, feed: Feed, bronze: Layer, interval: str | None = None
) -> StreamingQuery:
    """Append the rows of each new file in ``landing_dir`` to the feed's bronze table."""
    return _start_append_stream(
        stream_feed(bronze.spark, landing_dir, feed), bronze, feed.table, interval
    )


def start_silver_ingest(
    feed: Feed, bronze: Layer, silver: Layer, interval: str | None = None
) -> StreamingQuery:
    """Cast committed bronze rows to their target types and append them to the feed's silver table."""
    bronze_stream = bronze.spark.readStream.schema(feed.delivered_schema).parquet(
        bronze.location(feed.table)
    )
    return _start_append_stream(feed.typed(bronze_stream), silver, feed.table, interval)


def ingest_landed_files(
    landing_dir: str, feed: Feed, bronze: Layer, silver: Layer
) -> DataFrame:
    """Ingest the files that landed since the last call into bronze and silver, and return the silver table."""
    start_bronze_ingest(landing_dir, feed, bronze).awaitTermination()
    start_silver_ingest(feed, bronze, silver).awaitTermination()
    for layer in (bronze, silver):
        layer.refresh(feed.table)
    return silver.read(feed.table)
