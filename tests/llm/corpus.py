"""Small synthetic corpora for tests."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row",
    "key",
    "size",
    "hash",
    "content",
    "origin",
    "copies",
    "kept",
    "keep_id",
    "score",
    "verdict",
    "lang_pred",
    "piece_ids",
    "spans",
    "row_id",
    "node",
    "label",
    "place",
    "start",
    "segment",
    "address",
    "_salt",
    "a.b",
)

LONG_TEXT = " ".join(f"word{number * number % 50021}" for number in range(250_000))

EDGE_CASE_ROWS = [
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\n\x0b\x0c\r", "en", "web"),
    (4, "One Two\u00a0three 😀 é\x00x\x1cy\x85z", "en", None),
    (5, "twice the same row of text", "en", "books"),
    (5, "twice the same row of text", "en", "books"),
    (6, "one id for the first text", "en", "books"),
    (6, "one id for the second text", "en", "web"),
    (None, "a text without any id at all", None, "web"),
    (-7, LONG_TEXT, "en", "books"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(
        create_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    ).repartition(3)


def make_empty_documents(spark: SparkSession) -> DataFrame:
    return create_df(spark, DOCUMENTS_SCHEMA, [])


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def folded(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(
    rng: random.Random, count: int, vocabulary: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def edited(rng: random.Random, original_words: list[str], num_edits: int) -> list[str]:
    edited_words = list(original_words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"edit{rng.randrange(10**9)}"
    return edited_words
