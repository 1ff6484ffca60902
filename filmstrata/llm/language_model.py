"""Score texts with a fitted Pitman-Yor bigram model that may be far too large for a single machine.

Texts are stored as token blocks. Each block looks up its distinct words and bigrams in the model's shards and
scores its texts from the responses, so a frequent bigram is sent once per block and nothing is broadcast.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from filmstrata.llm.arrays import (
    flatten_binary,
    to_list_array,
    lengths_to_offsets,
    row_sums,
)
from filmstrata.llm.frames import write_scratch_table
from filmstrata.llm.shards import (
    group_by_shard,
    map_rows_to_messages,
    lookup_sharded_values,
    compress_array,
    build_messages,
    get_shard_ids,
    decompress_array,
)
from filmstrata.llm.tokens import bigram_keys, token_blocks

# Per word: token count, mean table count in its restaurant, and mean probability from the parent's existing
# tables. "Table" and "restaurant" refer to the Chinese restaurant process.
WORD_ENTRY_DTYPE = np.dtype([("count", "i8"), ("hosted", "f4"), ("parent", "f4")])
# Per bigram: its count minus the discount for its mean table count.
BIGRAM_ENTRY_DTYPE = np.dtype("f4")

_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_TOKENS_PER_LOOKUP = 1 << 19
_MAX_WAVES = 3


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_idx, (block, tokens) in enumerate(token_blocks(batches)):
        words, word_idx = np.unique(tokens, return_inverse=True)
        counts = np.asarray(block["count"])
        compressed = {
            "words": [compress_array(words)],
            "places": [compress_array(word_idx.astype(np.int32))],
            "counts": [compress_array(counts)],
        }
        passthrough = to_list_array(
            block["carried"].combine_chunks(), np.array([0, len(block)])
        )
        yield pa.record_batch(
            compressed
            | {"place": [block_idx], "tokens": [len(tokens)], "carried": passthrough}
        )


def _build_lookup_requests(block: dict, shard_count: int) -> Iterator[pa.RecordBatch]:
    words = decompress_array(block["words"], "u8")
    bigrams = np.sort(bigram_keys(words[decompress_array(block["places"], "i4")]))
    bigrams = bigrams[np.append(True, bigrams[1:] != bigrams[:-1])]
    yield build_messages(
        get_shard_ids(bigrams, shard_count), block["address"], records=bigrams
    )
    yield build_messages(
        shard_count + get_shard_ids(words, shard_count), block["address"], records=words
    )


def _read_shard(shard: dict, shard_count: int) -> tuple[np.ndarray, np.ndarray]:
    entry_dtype = (
        BIGRAM_ENTRY_DTYPE if shard["address"] < shard_count else WORD_ENTRY_DTYPE
    )
    return decompress_array(shard["keys"], "u8"), decompress_array(
        shard["entries"], entry_dtype
    )


@dataclass(frozen=True)
class ModelParams:
    """Scalar model parameters. ``floor`` is the parent's mean probability of drawing a word at a new table."""

    shard_count: int
    tokens: int
    words: int
    discount: float
    strength: float
    floor: float

    def score_block(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        compressed = block.drop_columns("carried").to_pylist()[0]
        words = decompress_array(compressed["words"], "u8")
        word_idx = decompress_array(compressed["places"], "i4")
        counts = decompress_array(compressed["counts"], "i8")
        bigrams, bigram_idx = np.unique(
            bigram_keys(words[word_idx]), return_inverse=True
        )
        payload = flatten_binary(
            responses.sort_by("sender")["records"].combine_chunks()
        )[0]
        bigram_entries, word_entries = np.split(
            payload, [len(bigrams) * BIGRAM_ENTRY_DTYPE.itemsize]
        )
        bigram_entries = bigram_entries.view(BIGRAM_ENTRY_DTYPE)
        word_entries = word_entries.view(WORD_ENTRY_DTYPE)

        contexts = np.roll(word_idx, 1)
        offsets = lengths_to_offsets(counts)
        parent_probs = word_entries["parent"].astype(np.float64) + self.floor
        backoff_weights = self.strength + self.discount * word_entries["hosted"].astype(
            np.float64
        )
        token_probs = (
            bigram_entries[bigram_idx]
            + backoff_weights[contexts] * parent_probs[word_idx]
        ) / (self.strength + word_entries["count"])[contexts]
        unigram_log_probs = np.log10(
            (word_entries["count"] + 1) / (self.tokens + self.words + 1)
        )
        return pa.table(
            {
                "n_tokens": counts,
                "n_known": row_sums((word_entries["count"] > 0)[word_idx], offsets),
                "base_score": row_sums(unigram_log_probs[word_idx], offsets),
                "score": row_sums(np.log10(token_probs), offsets),
                "carried": block["carried"].combine_chunks().flatten(),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """Sharded bigram model. ``table`` has one (address, keys, entries) row per shard: bigram shards, then word shards."""

    table: DataFrame
    constants: ModelParams

    def score(
        self, documents: DataFrame, *, carry: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``carry`` columns and the log10 probability of its full ``text`` as ``score``.

        A token's probability is averaged over the sampled seating arrangements of its context and the parent.
        Also returns ``perplexity``, ``n_tokens``, ``n_known`` (tokens seen in training), and ``base_score``,
        an add-one smoothed unigram baseline to compare the model against.

        A null or empty text contains only its end token. Rows are scored independently, including duplicates
        and rows with null passthrough columns. Other columns are ignored. Empty input gives empty output.
        """
        params = self.constants
        shard_count = self.constants.shard_count
        texts_df = documents.select(F.struct(*carry).alias("carried"), "text")
        passthrough_type = texts_df.schema["carried"].dataType.toNullable()
        schema = StructType.fromDDL(
            "words binary, places binary, counts binary, place long, tokens long"
        )
        encoded_df = texts_df.mapInArrow(
            _encode, schema.add("carried", ArrayType(passthrough_type))
        )
        blocks = write_scratch_table(
            encoded_df.withColumn("task", F.spark_partition_id()), "token_blocks"
        )
        block_stats = blocks.rows.agg(
            F.sum("tokens"), F.max("task") + 1, F.max("place") + 1
        ).first()
        num_tokens, num_partitions, blocks_per_partition = (
            value or 1 for value in block_stats
        )
        block_id = F.col("task") * blocks_per_partition + F.col("place")

        # Run lookups in waves to bound the number of tokens a shard serves at once and to reuse shuffle space.
        num_lookups = math.ceil(num_tokens / shard_count / _TOKENS_PER_LOOKUP)
        num_waves = min(num_lookups, _MAX_WAVES)
        score_dfs = []
        build_requests = partial(_build_lookup_requests, shard_count=shard_count)
        read_shard = partial(_read_shard, shard_count=shard_count)
        schema = StructType.fromDDL(_SCORES_SCHEMA).add("carried", passthrough_type)
        blocks_per_wave = math.ceil(num_partitions * blocks_per_partition / num_waves)
        for wave in range(num_waves):
            wave_df = blocks.rows.where(block_id % num_waves == wave).withColumn(
                "address", (block_id / num_waves).cast("int")
            )
            requests_df = map_rows_to_messages(
                wave_df.select("address", "words", "places"), build_requests
            )
            responses_df = lookup_sharded_values(
                requests_df,
                self.table,
                2 * shard_count,
                read_shard,
                copies=math.ceil(num_lookups / num_waves),
            )
            cogrouped = group_by_shard(wave_df, blocks_per_wave).cogroup(
                group_by_shard(responses_df, blocks_per_wave)
            )
            scored_df = cogrouped.applyInArrow(
                lambda block, responses: params.score_block(block, responses), schema
            )
            score_dfs.append(write_scratch_table(scored_df, "scores").rows)
        blocks.discard()
        perplexity = F.pow(10, -F.col("score") / F.col("n_tokens"))
        columns = [
            "carried.*",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
            perplexity.alias("perplexity"),
        ]
        return reduce(DataFrame.union, score_dfs).select(*columns)
