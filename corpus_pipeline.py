"""Corpus preprocessing pipeline: language filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes (spark, docs, sf_dir) and processes the previous stage's full output. All but the last return
rows of ``docs`` with every column unchanged, including any extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmstrata.llm import exact_dedup, language, mixing, near_dedup, pieces
from filmstrata.llm.queries import (
    EXACT_DEDUP_OPTIONS,
    MIX_OPTIONS,
    limit_arrow_batches,
    read_table,
)
from filmstrata.llm.vocabulary import Vocabulary
from filmstrata.workspace import ScratchFolder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep the documents it classifies confidently.

    Null texts and texts with no letters are dropped. A missing label or id does not exclude a document.
    """
    limit_arrow_batches(spark)
    return language.fit_language_identifier(docs).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per cluster at 80% five-word shingle similarity, plus rows with no words or no id."""
    limit_arrow_batches(spark)
    return near_dedup.drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source mix, emitting each row zero, one or two times. Null is a separate source."""
    return mixing.plan_mix(docs, **MIX_OPTIONS).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's id, language, source and sampled subword piece ids (null for null text)."""
    limit_arrow_batches(spark)
    encoded = pieces.encode(docs, Vocabulary.load())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "piece_ids",
        F.array_size("piece_ids").alias("n_pieces"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared scratch storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.mode("append").parquet(folder.path)
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder.path)
        previous_folder = folder
    return docs
