"""Read a folder of Parquet extracts, with one ``<table>.parquet`` of raw rows per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmstrata import filesystem
from filmstrata.sources import feeds
from filmstrata.sources.feeds import Feed
from filmstrata.sources.lines import LINES_SCHEMA


@dataclass(frozen=True)
class Extracts:
    """Reader for Parquet extracts. Feed properties return rows cast to silver types, without deduplication."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return filesystem.join(self.folder, f"{table}.parquet")

    def delivered(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.delivered_schema).parquet(
            self.path(feed.table)
        )

    def typed(self, feed: Feed) -> DataFrame:
        return feed.typed(self.delivered(feed))

    def read(self, table: str) -> DataFrame:
        """Read a feed by table name, so that extracts can be used in place of a silver layer."""
        return self.typed(feeds.FEEDS_BY_TABLE[table])

    @property
    def titles(self) -> DataFrame:
        return self.typed(feeds.TITLE_BASICS)

    @property
    def ratings(self) -> DataFrame:
        return self.typed(feeds.TITLE_RATINGS)

    @property
    def people(self) -> DataFrame:
        return self.typed(feeds.NAME_BASICS)

    @property
    def credits(self) -> DataFrame:
        return self.typed(feeds.TITLE_PRINCIPALS)

    @property
    def akas(self) -> DataFrame:
        return self.typed(feeds.TITLE_AKAS)

    @property
    def episodes(self) -> DataFrame:
        return self.typed(feeds.TITLE_EPISODE)

    @property
    def crew(self) -> DataFrame:
        return self.typed(feeds.TITLE_CREW)

    @property
    def rating_updates(self) -> DataFrame:
        return self.typed(feeds.RATING_UPDATES)

    @property
    def title_updates(self) -> DataFrame:
        return self.typed(feeds.TITLE_UPDATES)

    @property
    def lines(self) -> DataFrame:
        """Unparsed source files, with one row per line."""
        return self.spark.read.schema(LINES_SCHEMA).parquet(self.path("landing_lines"))
