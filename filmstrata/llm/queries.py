"""Queries that run the corpus operators with production settings on a folder of ``<table>.parquet`` extracts."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from filmstrata.llm import (
    chat,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    personal_data,
    pieces,
    search,
)
from filmstrata.llm.frames import WORD_PATTERN
from filmstrata.llm.pitman_yor import fit_language_model
from filmstrata.llm.substring_dedup import remove_duplicate_substrings
from filmstrata.llm.vocabulary import Vocabulary
from filmstrata.sources.extracts import Extracts

MIX_OPTIONS = {"weights": (5, 2, 1), "total_share": 1.5, "max_epochs": 2}
EXACT_DEDUP_OPTIONS = {"keep": "largest", "fold_case": True}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONVERSATION_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "in_order": pa.bool_(),
        "complete": pa.bool_(),
    }
)
_DIGESTS_PER_BATCH = 4096


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless it is already configured, since Spark buffers each batch several times."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "3m")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet extract and default the session to small Arrow batches."""
    limit_arrow_batches(spark)
    return spark.read.parquet(Extracts(spark, folder).path(table))


def _is_held_out(fold_count: int) -> Column:
    """Flag one of ``fold_count`` folds as the holdout set by hashing ``doc_id``. Null ids go to the training set."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(2)


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as a comma-separated list of ``label:start:end``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span[label_field], span.start, span.end),
        ),
        ",",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return mixing.plan_mix(
        read_table(spark, folder, "documents"), **MIX_OPTIONS
    ).decisions()


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled piece ids and whether they decode back to the original text."""
    encoded = pieces.encode(
        read_table(spark, folder, "documents"), Vocabulary.load(), verify=True
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").cast("long").alias("n_pieces"),
        "lossless",
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII counts by kind, all redacted spans, and the sanitised text."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans_by_kind(*kinds: str) -> Column:
        return _format_spans(F.concat(*map(filter_spans, kinds)), "kind")

    return personal_data.sanitise(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.ENTITY_KINDS
        ),
        F.sha2(format_spans_by_kind(*personal_data.ENTITY_KINDS), 256).alias(
            "base_sha256"
        ),
        format_spans_by_kind(
            *personal_data.ENTITY_KINDS, personal_data.TERM_KIND
        ).alias("spans"),
        F.col("text").alias("sanitised"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a quarter of the documents from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(4)
    )
    identifier = language.fit_language_identifier(documents.where("NOT held_out"))
    spans = _format_spans(F.col("lang_spans"), "lang").alias("spans")
    return identifier.identify(documents).select(
        "doc_id", "held_out", "lang_pred", "score", spans
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity, holding out a seventh of them from training."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(7)
    )
    model = fit_language_model(documents.where("NOT held_out"))
    train_tokens = F.lit(model.constants.tokens).cast("long").alias("train_tokens")
    return model.score(documents, carry=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as the one to keep."""
    documents = read_table(spark, folder, "documents")
    marked = exact_dedup.mark_exact_duplicates(
        documents, digest=lambda text: F.sha2(text, 256), **EXACT_DEDUP_OPTIONS
    )
    return marked.withColumnRenamed("digest", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on five-word shingles."""
    return near_dedup.group_near_duplicates(
        read_table(spark, folder, "documents"), similarity=0.85
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word passages seen earlier; return each document's word counts and a checksum of its remaining words."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    )
    remaining_text = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five inner-product neighbours of every fiftieth embedding, quantised with a scale of 256."""
    vector = search.quantise(F.col("embedding"), 256)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return search.find_top_k_matches(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, 5
    )


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    digest = {
        "conv_id": conv_id,
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "in_order": True,
    }
    for part in parts:
        turns_hash.update(part["turns"])
        loss_hash.update(part["loss"])
        digest |= {
            name: digest[name] + part[name]
            for name in ("n_turns", "loss_chars", "formatted_chars")
        }
        digest |= {
            "in_order": digest["in_order"] and part["in_order"],
            "complete": part["completes"],
        }
    return digest | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(parts, lambda part: part["conv_id"])
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _CONVERSATION_DIGEST_SCHEMA)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Render and re-parse each conversation, then checksum its turns and the text selected by the loss mask.

    SHA-256 cannot be computed in parallel, so each conversation's parts are hashed sequentially in order.
    """
    parts = chat.parse_rendered(chat.render_conversations(chat.format_turns(turns)))
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    loss_text = F.array_join("loss_texts", "")
    parts = parts.select(
        F.col("conv_id").cast("long"),
        "start",
        F.array_join(lines, "").cast("binary").alias("turns"),
        loss_text.cast("binary").alias("loss"),
        F.size("turns").alias("n_turns"),
        F.length(loss_text).alias("loss_chars"),
        F.length("text").alias("formatted_chars"),
        "in_order",
        "completes",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "start")
    return sorted_parts.mapInArrow(
        _digest_batches, from_arrow_schema(_CONVERSATION_DIGEST_SCHEMA)
    )
