"""Exact deduplication by 128-bit content hash, verified byte by byte. Uses built-in functions only.

Texts are aggregated map-side, so a text with a billion duplicates is shuffled only once per task.
``mark_exact_duplicates`` groups by hash first. Only rows with a duplicate hash need a byte comparison, and a Bloom
filter on their ids excludes the other texts from the shuffle, as far as its bounded size allows.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.frames import (
    with_row_struct,
    lowercase_ascii,
    coalesce_text,
    split_by_bloom_filter,
    write_scratch_table,
)
from filmstrata.operators.joins import lookup_join

KeepStrategy = Literal["smallest", "largest"]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def normalised_text(*, fold_case: bool) -> Column:
    """Normalise ``text`` for comparison: replace null with an empty string and optionally lowercase ASCII letters."""
    return (
        lowercase_ascii(coalesce_text("text")) if fold_case else coalesce_text("text")
    )


def _find_duplicate_hashes(
    hashes: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return duplicate hashes with their ``group_size``, and the matching ids, from materialized (doc_id, hash) rows."""
    groups = hashes.groupBy("hash").agg(F.count("*").alias("group_size"), *aggregates)
    duplicate_hashes = write_scratch_table(
        groups.where("group_size > 1"), "shared_hashes"
    ).rows
    return (
        duplicate_hashes,
        write_scratch_table(
            lookup_join(hashes, duplicate_hashes, "hash", "semi").select("doc_id"),
            "sharing_ids",
        ).rows,
    )


def mark_exact_duplicates(
    documents: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    digest: Callable[[Column], Column] = F.md5,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each (doc_id, text) row.

    Rows are grouped by ``content_hash`` and then by their bytes, so a hash collision never merges different
    texts. ``keep`` selects the smallest or largest id in each group. ``digest`` is computed on the normalised text,
    for catalogues that require a specific checksum.

    Null text equals the empty string, and texts of any length are compared. Repeated rows are all counted and get
    the same result. A row with a null id is kept only if every id in its group is null. Other columns are ignored,
    and empty input produces empty output.
    """

    def hash_documents(df: DataFrame) -> DataFrame:
        texts = df.select(
            "doc_id", normalised_text(fold_case=fold_case).alias("content")
        )
        return texts.withColumns(
            {"hash": content_hash(F.col("content")), "digest": digest(F.col("content"))}
        )

    keep_id = _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id")
    hashes = write_scratch_table(
        hash_documents(documents).drop("content"), "content_hashes"
    ).rows
    duplicate_hashes, candidate_ids = _find_duplicate_hashes(hashes, keep_id)
    singleton_defaults = {
        "keep_id": F.coalesce("keep_id", "doc_id"),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    marked = lookup_join(hashes, duplicate_hashes, "hash", "left").withColumns(
        singleton_defaults
    )

    candidates = hash_documents(
        split_by_bloom_filter(
            documents.select("doc_id", "text"), candidate_ids, "doc_id"
        )[0]
    )
    variant_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = write_scratch_table(
        variant_counts.where("count > 1").select("hash"), "collisions"
    )
    if collisions.count:
        # Resolve hash collisions by regrouping the affected rows on their full content.
        colliding_rows = write_scratch_table(
            lookup_join(candidates, collisions.rows, "hash", "semi", skew=hashes),
            "collided",
        ).rows
        groups = colliding_rows.groupBy("hash", "content").agg(
            keep_id, F.count("*").alias("group_size")
        )
        resolved = lookup_join(colliding_rows, groups, ["hash", "content"]).drop(
            "content"
        )
        marked = lookup_join(
            marked, collisions.rows, "hash", "anti", skew=hashes
        ).unionByName(resolved)
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return marked.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    keep: KeepStrategy = "smallest",
    fold_case: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Return the full row that ``mark_exact_duplicates`` keeps for each text. Repeated rows are returned once."""
    df = with_row_struct(
        documents, doc_id=F.col("doc_id"), content=normalised_text(fold_case=fold_case)
    )
    doc_id = F.col("doc_id")
    row_to_keep = {
        "smallest": F.min_by("row", F.struct(doc_id.isNull(), doc_id)),
        "largest": F.max_by("row", F.struct(doc_id.isNotNull(), doc_id)),
    }[keep]
    return (
        df.groupBy(content_hash(F.col("content")), "content")
        .agg(row_to_keep.alias("row"))
        .select("row.*")
    )
