"""Catalogue feed definitions: columns in source order and their silver layer types."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.values import (
    DECIMAL,
    INTEGER,
    LIST,
    NUMERIC_TYPES,
    TEXT,
    is_invalid_number,
    parse,
)


class InvalidNumberError(ValueError):
    """Raised when a non-missing value in a numeric column cannot be parsed."""


@dataclass(frozen=True)
class Feed:
    """A source feed. ``columns`` arrive as strings; ``envelope`` metadata records when and how a row was sent."""

    table: str
    columns: Mapping[str, str]
    envelope: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        return self.table.replace("_", ".") + ".tsv"

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def numbers(self) -> dict[str, str]:
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if dtype in NUMERIC_TYPES
        }

    @property
    def delivered_schema(self) -> str:
        types = dict.fromkeys(self.columns, TEXT) | dict(self.envelope)
        return ", ".join(f"`{name}` {dtype}" for name, dtype in types.items())

    def with_types(self, **types: str) -> "Feed":
        return replace(self, columns={**self.columns, **types})

    def typed(self, df: DataFrame) -> DataFrame:
        """Cast raw columns to their silver types. Invalid numeric values become null."""
        return df.select(*self._values, *self.envelope)

    def check_numbers(self, df: DataFrame) -> None:
        """Raise ``InvalidNumberError`` if a non-missing value would be cast to null. Reads only numeric columns."""
        error_messages = [
            F.when(
                is_invalid_number(name, dtype),
                F.concat(F.lit(f"{self.table}.{name} is not a number: "), name),
            )
            for name, dtype in self.numbers.items()
        ]
        if error_messages and (
            first_error := df.select(F.coalesce(*error_messages).alias("fault"))
            .dropna()
            .first()
        ):
            raise InvalidNumberError(first_error.fault)

    @cached_property
    def _values(self) -> list[Column]:
        return [parse(name, dtype).alias(name) for name, dtype in self.columns.items()]


TITLE_BASICS = Feed(
    "title_basics",
    {
        "tconst": TEXT,
        "titleType": TEXT,
        "primaryTitle": TEXT,
        "originalTitle": TEXT,
        "isAdult": INTEGER,
        "startYear": INTEGER,
        "endYear": INTEGER,
        "runtimeMinutes": TEXT,
        "genres": LIST,
    },
)
TITLE_RATINGS = Feed(
    "title_ratings", {"tconst": TEXT, "averageRating": DECIMAL, "numVotes": INTEGER}
)
NAME_BASICS = Feed(
    "name_basics",
    {
        "nconst": TEXT,
        "primaryName": TEXT,
        "birthYear": INTEGER,
        "deathYear": INTEGER,
        "primaryProfession": LIST,
        "knownForTitles": LIST,
    },
)
TITLE_PRINCIPALS = Feed(
    "title_principals",
    {
        "tconst": TEXT,
        "ordering": INTEGER,
        "nconst": TEXT,
        "category": TEXT,
        "job": TEXT,
        "characters": TEXT,
    },
)
TITLE_AKAS = Feed(
    "title_akas",
    {
        "titleId": TEXT,
        "ordering": INTEGER,
        "title": TEXT,
        "region": TEXT,
        "language": TEXT,
        "types": LIST,
        "attributes": LIST,
        "isOriginalTitle": INTEGER,
    },
)
TITLE_EPISODE = Feed(
    "title_episode",
    {
        "tconst": TEXT,
        "parentTconst": TEXT,
        "seasonNumber": INTEGER,
        "episodeNumber": INTEGER,
    },
)
TITLE_CREW = Feed("title_crew", {"tconst": TEXT, "directors": LIST, "writers": LIST})

RATING_UPDATES = Feed(
    "rating_updates",
    TITLE_RATINGS.columns,
    {"update_id": "bigint", "exported_at": "timestamp", "landed_at": "timestamp"},
)
TITLE_UPDATES = Feed(
    "title_updates",
    TITLE_BASICS.columns,
    {
        "change_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        "landed_at": "timestamp",
    },
)
NAME_UPDATES = Feed("name_updates", NAME_BASICS.columns, TITLE_UPDATES.envelope)

CORE_FEEDS = (TITLE_BASICS, TITLE_RATINGS, NAME_BASICS, TITLE_PRINCIPALS, TITLE_AKAS)
FILE_FEEDS = (*CORE_FEEDS, TITLE_EPISODE, TITLE_CREW)
FEEDS_BY_TABLE = {feed.table: feed for feed in FILE_FEEDS}
