"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.functions.bits import bit_mask
from filmstrata.workspace import ScratchTable

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SECTION_CHARS = 256
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 21
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def coalesce_text(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def lowercase_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_substrings(text: Column | str, spans: Column | str) -> Column:
    """Extract a substring of ``text`` for each (start, end) code point span; it is empty unless start < end.

    ``substr`` scans from the start of the string, so with many spans the cost would be quadratic in text length.
    To avoid this, the text is split into short sections once, and each span reads only the sections it overlaps.
    """

    def extract_span(sections: Column, span: Column) -> Column:
        section_bounds = (
            F.floor(offset / _SECTION_CHARS).cast("int")
            for offset in (span.start, F.greatest(span.start, span.end))
        )
        overlapping = F.transform(
            F.sequence(*section_bounds), lambda index: F.get(sections, index)
        )
        return F.substr(
            F.array_join(overlapping, ""),
            span.start % _SECTION_CHARS + 1,
            span.end - span.start,
        )

    # Wrap the sections in a single-element array so they are evaluated once per row, not once per span.
    wrapped_sections = F.array(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_SECTION_CHARS}}}+"), 0)
    )
    return F.transform(
        wrapped_sections,
        lambda sections: F.transform(spans, lambda span: extract_span(sections, span)),
    )[0]


def with_row_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct to avoid name collisions, and add the given ``columns``."""
    return rows.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Return one (doc_id, text) row per non-null id, keeping the lexicographically greatest text.

    The ids are checked first, so texts are shuffled only if there are duplicate ids.
    """
    valid_docs = documents.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    # Even a no-op cast would prevent Spark from reusing one shuffle of the texts across two joins.
    if valid_docs.dtypes[0][1] != "bigint":
        valid_docs = valid_docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    return valid_docs.groupBy("doc_id").agg(F.max("text").alias("text"))


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and non-matches of the materialized ``keys``.

    The Bloom filter has a bounded size, so its false positive rate rises when the keys exceed its capacity.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = F.pmod(F.xxhash64(on), F.lit(num_words))
    mask = bit_mask(F.xxhash64(on, F.lit(1))).bitwiseOR(
        bit_mask(F.xxhash64(on, F.lit(2)))
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(may_match).select(*rows.columns), probed.where(
        ~may_match
    ).select(*rows.columns)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_scratch_table(rows: DataFrame, label: str) -> ScratchTable:
    """Write ``rows`` to shared scratch storage and immediately clean up the upstream shuffle files."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return ScratchTable(rows, label)
