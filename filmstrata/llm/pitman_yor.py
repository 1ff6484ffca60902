"""Fit a hierarchical Pitman-Yor language model (Teh 2006) by Gibbs sampling.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the tokens that follow
it. Each of its tables is a customer of the shared parent restaurant, which has a uniform base distribution.

Bigrams are sharded by bigram hash, so a very frequent context word is spread across all shards.
This is valid because the bigrams are conditionally independent given two auxiliary variables per word:
a rate for its restaurant and its share of the parent distribution. Each sweep has three steps:

1. Word shards sample the auxiliary variables and send them to the bigram shards that need them.
2. Bigram shards resample their table counts and send them back. A singleton bigram always has one table.
3. Word shards resample the parent's table counts, using the bigram tables as its customers.

No bigrams are pruned, and only aggregate totals are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.llm.arrays import flatten_binary, combine_hashes, row_sums, run_offsets
from filmstrata.llm.frames import write_scratch_table
from filmstrata.llm.language_model import (
    BIGRAM_ENTRY_DTYPE,
    WORD_ENTRY_DTYPE,
    ModelParams,
    LanguageModel,
)
from filmstrata.llm.seating import TableSampler
from filmstrata.llm.shards import (
    KEY_DTYPE,
    group_by_shard,
    route_records_by_key,
    process_shard_messages,
    lookup_sharded_values,
    compress_array,
    build_messages,
    records,
    get_shard_ids,
    decompress_array,
)
from filmstrata.llm.tokens import bigram_keys, token_blocks

_OCCURRENCE_DTYPES = {"counts": np.uint32, "contexts": np.uint64, "words": np.uint64}
# A bigram that occurs more than once. ``context`` and ``word`` are indices into the shard's ``repeat_words``.
_REPEAT_DTYPE = np.dtype([("count", "i8"), ("context", "i4"), ("word", "i4")])
# Per word: token count, tables in its own restaurant (hosted), and tables serving it in any restaurant (served).
_WORD_COUNTS_DTYPE = np.dtype(
    [("key", "u8"), ("count", "i8"), ("hosted", "i8"), ("served", "i8")]
)
# Per-word sampler state: current table counts and running sums over the samples.
_SEATING_DTYPE = np.dtype(
    [
        ("hosted", "i8"),
        ("served", "i8"),
        ("tables", "i8"),
        ("hosted_sum", "i8"),
        ("parent_sum", "f4"),
    ]
)
_DRAW_DTYPE = np.dtype([("rate", "f4"), ("share", "f4")])

_BIGRAM_SHARD_SCHEMA = "address int, singles binary, repeat_keys binary, repeats binary, repeat_words binary, tallies binary, dishes long"
_WORD_SHARD_SCHEMA = (
    "address int, tallies binary, seating binary, tokens long, words long, tables long"
)


def _build_shard_row(address: int, **values: int | bytes) -> pa.Table:
    return pa.Table.from_pylist([{"address": np.int32(address)} | values])


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    sums = np.zeros(size, np.int64)
    np.add.at(sums, indices, values.astype(np.int64))
    return sums


def _emit_bigram_counts(
    batches: Iterator[pa.RecordBatch], shard_count: int
) -> Iterator[pa.RecordBatch]:
    for _, tokens in token_blocks(batches):
        keys = bigram_keys(tokens)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        first_idx = order[runs[:-1]]
        shard_ids = get_shard_ids(keys[first_idx], shard_count)
        contexts = tokens[first_idx - 1]
        # Sort by shard, then context: small counts and runs of equal contexts compress very well in the shuffle.
        order = np.argsort(shard_ids.astype(np.uint64) << 32 | contexts >> 32)
        counts = np.diff(runs)[order].astype(np.uint32)
        words = tokens[first_idx[order]]
        yield build_messages(
            shard_ids[order], 0, counts=counts, contexts=contexts[order], words=words
        )


def _count_bigrams(mail: pa.Table) -> pa.Table:
    occurrences = {
        name: flatten_binary(mail[name].combine_chunks())[0].view(dtype)
        for name, dtype in _OCCURRENCE_DTYPES.items()
    }
    keys = combine_hashes(occurrences["contexts"], occurrences["words"])
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    first_idx = order[runs[:-1]]
    counts = row_sums(occurrences["counts"][order].astype(np.int64), runs)
    keys, is_repeat = keys[first_idx], counts > 1
    words, indices = np.unique(
        [occurrences["contexts"][first_idx], occurrences["words"][first_idx]],
        return_inverse=True,
    )
    context_idx, word_idx = indices = indices.reshape(2, -1)
    word_counts = records(
        _WORD_COUNTS_DTYPE,
        key=words,
        count=_sum_by_index(word_idx, counts, len(words)),
        hosted=np.bincount(context_idx, minlength=len(words)),
        served=np.bincount(word_idx, minlength=len(words)),
    )
    repeat_word_idx, indices = np.unique(indices[:, is_repeat], return_inverse=True)
    context_idx, word_idx = indices.reshape(2, -1)
    return _build_shard_row(
        address=mail["address"][0].as_py(),
        singles=compress_array(keys[~is_repeat]),
        repeat_keys=compress_array(keys[is_repeat]),
        repeats=compress_array(
            records(
                _REPEAT_DTYPE,
                count=counts[is_repeat],
                context=context_idx,
                word=word_idx,
            )
        ),
        repeat_words=compress_array(words[repeat_word_idx]),
        tallies=compress_array(word_counts),
        dishes=len(keys),
    )


def _build_word_shard(
    address: int, word_counts: np.ndarray, state: np.ndarray
) -> pa.Table:
    totals = {
        "tokens": int(word_counts["count"].sum()),
        "words": len(word_counts),
        "tables": int(state["tables"].sum()),
    }
    return _build_shard_row(
        address=address,
        tallies=compress_array(word_counts),
        seating=compress_array(state),
        **totals,
    )


def _count_words(mail: pa.Table) -> pa.Table:
    """Aggregate partial word counts and initialise the sampler state with one table per bigram and per word."""
    partial_counts = flatten_binary(mail["records"].combine_chunks())[0].view(
        _WORD_COUNTS_DTYPE
    )
    keys, indices = np.unique(partial_counts["key"], return_inverse=True)
    sums = {
        name: _sum_by_index(indices, partial_counts[name], len(keys))
        for name in ("count", "hosted", "served")
    }
    state = records(
        _SEATING_DTYPE, hosted=sums["hosted"], served=sums["served"], tables=1
    )
    return _build_word_shard(
        mail["address"][0].as_py(), records(_WORD_COUNTS_DTYPE, key=keys, **sums), state
    )


@dataclass(frozen=True)
class _GibbsSweep:
    """The steps of one Gibbs sweep, along with the parent restaurant's totals."""

    sampler: TableSampler
    discount: float
    strength: float
    seed: int
    words: int
    customers: int
    tables: int
    number: int = 0
    is_sample: bool = False

    def _random(self, step: int, address: int = 0) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, step, address])

    @property
    def floor(self) -> float:
        """The probability the parent assigns each word via a new table. Unknown words count as one extra word."""
        return (
            (self.strength + self.discount * self.tables)
            / (self.strength + self.customers)
            / (self.words + 1)
        )

    def draw_weights(self, shard: dict) -> tuple[np.ndarray, np.ndarray]:
        state = decompress_array(shard["seating"], _SEATING_DTYPE)
        rng = self._random(1, shard["address"])
        rates = rng.standard_gamma(self.strength / self.discount + state["hosted"])
        word_mass = rng.standard_gamma(
            state["served"] - self.discount * state["tables"]
        )
        shares = word_mass / (self.strength + self.customers) + self.floor
        return decompress_array(shard["tallies"], _WORD_COUNTS_DTYPE)["key"], records(
            _DRAW_DTYPE, rate=rates, share=shares
        )

    def reseat_contexts(self, shard: dict, mail: np.ndarray) -> pa.Table:
        repeats = decompress_array(shard["repeats"], _REPEAT_DTYPE)
        words = decompress_array(shard["repeat_words"], "u8")
        draws = mail.view(_DRAW_DTYPE)
        weights = (
            self.discount
            * draws["rate"][repeats["context"]]
            * draws["share"][repeats["word"]]
        )
        extra_tables = (
            self.sampler.draw(
                repeats["count"].copy(), weights, self._random(2, shard["address"])
            )
            - 1
        )
        hosted, served = (
            _sum_by_index(repeats[field], extra_tables, len(words))
            for field in ("context", "word")
        )
        deltas = records(_WORD_COUNTS_DTYPE, key=words, hosted=hosted, served=served)[
            hosted + served > 0
        ]
        return _build_shard_row(
            address=shard["address"],
            further=compress_array(extra_tables),
            tallies=compress_array(deltas),
            tables=int(extra_tables.sum()),
        )

    def reseat_parent(self, shard: dict, mail: np.ndarray) -> pa.Table:
        word_counts = decompress_array(shard["tallies"], _WORD_COUNTS_DTYPE)
        state = decompress_array(shard["seating"], _SEATING_DTYPE)
        deltas = mail.view(_WORD_COUNTS_DTYPE)
        indices = np.searchsorted(word_counts["key"], deltas["key"])
        for field in ("hosted", "served"):
            state[field] = word_counts[field] + _sum_by_index(
                indices, deltas[field], len(word_counts)
            )
        rate = self._random(0).standard_gamma(
            self.strength / self.discount + self.tables
        )
        weights = np.full(len(word_counts), self.discount * rate / (self.words + 1))
        state["tables"] = self.sampler.draw(
            state["served"].copy(), weights, self._random(3, shard["address"])
        )
        if self.is_sample:
            discounted_counts = state["served"] - self.discount * state["tables"]
            state["hosted_sum"] += state["hosted"]
            state["parent_sum"] += discounted_counts / (self.strength + self.customers)
        return _build_word_shard(shard["address"], word_counts, state)


def _average_bigrams(
    shard: pa.Table, table_samples: pa.Table, discount: float
) -> pa.Table:
    shard = shard.to_pylist()[0]
    singleton_keys = decompress_array(shard["singles"], "u8")
    counts = decompress_array(shard["repeats"], _REPEAT_DTYPE)["count"]
    mean_tables = 1 + sum(
        decompress_array(extra_tables, "i8")
        for extra_tables in table_samples["further"].to_pylist()
    ) / len(table_samples)
    keys = np.append(singleton_keys, decompress_array(shard["repeat_keys"], "u8"))
    discounted_counts = np.append(
        np.full(len(singleton_keys), 1 - discount), counts - discount * mean_tables
    ).astype(BIGRAM_ENTRY_DTYPE)
    order = np.argsort(keys, kind="stable")
    return _build_shard_row(
        address=shard["address"],
        keys=compress_array(keys[order]),
        entries=compress_array(discounted_counts[order]),
    )


def _average_words(
    batches: Iterator[pa.RecordBatch], shard_count: int, samples: int
) -> Iterator[pa.RecordBatch]:
    for shard in (row for batch in batches for row in batch.to_pylist()):
        word_counts = decompress_array(shard["tallies"], _WORD_COUNTS_DTYPE)
        state = decompress_array(shard["seating"], _SEATING_DTYPE)
        means = {
            "hosted": state["hosted_sum"] / samples,
            "parent": state["parent_sum"] / samples,
        }
        entries = compress_array(
            records(WORD_ENTRY_DTYPE, count=word_counts["count"], **means)
        )
        yield from _build_shard_row(
            address=shard_count + shard["address"],
            keys=compress_array(word_counts["key"]),
            entries=entries,
        ).to_batches()


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def fit_language_model(
    documents: DataFrame,
    *,
    discount: float = 0.8,
    strength: float = 1.0,
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    shard_bytes: int = 8 << 20,
) -> LanguageModel:
    """Fit a bigram model on the full ``text`` of every row, averaging over ``samples`` sweeps after ``burn_in``.

    One shard is created per ``shard_bytes`` of text, so task memory does not grow with the corpus. The model
    depends on the texts and ``seed``, not on row order or partitioning. Null text is treated as empty, duplicate
    rows are counted each time, other columns are ignored, and empty input produces an empty vocabulary.
    """
    if not 0 < discount < 1 or strength <= 0 or samples < 1:
        raise ValueError(
            "the discount must lie between 0 and 1, and the strength and the samples must be positive"
        )
    texts = documents.select("text")
    (total_bytes,) = _sum_columns(
        texts.select((F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("size")),
        "size",
    )
    shard_count = max(math.ceil(total_bytes / shard_bytes), 1)
    schema = "address int, sender int, counts binary, contexts binary, words binary"
    occurrences = texts.mapInArrow(
        partial(_emit_bigram_counts, shard_count=shard_count), schema
    )
    bigrams = write_scratch_table(
        group_by_shard(occurrences, shard_count).applyInArrow(
            _count_bigrams, _BIGRAM_SHARD_SCHEMA
        ),
        "bigrams",
    )
    partial_counts = route_records_by_key(
        bigrams.rows, "tallies", _WORD_COUNTS_DTYPE, shard_count
    )
    words = write_scratch_table(
        group_by_shard(partial_counts, shard_count).applyInArrow(
            _count_words, _WORD_SHARD_SCHEMA
        ),
        "words",
    )
    (bigram_count,), (token_count, vocab_size) = _sum_columns(
        bigrams.rows, "dishes"
    ), _sum_columns(words.rows, "tokens", "words")

    sweep = _GibbsSweep(
        TableSampler(discount),
        discount,
        strength,
        seed,
        vocab_size,
        bigram_count,
        vocab_size,
    )
    requests = route_records_by_key(
        bigrams.rows, "repeat_words", KEY_DTYPE, shard_count
    )
    repeats = bigrams.rows.select("address", "repeats", "repeat_words")
    bigram_states = []
    floors = []
    for iteration in range(burn_in + samples):
        sweep = replace(sweep, number=iteration, is_sample=iteration >= burn_in)
        draws = lookup_sharded_values(
            requests, words.rows, shard_count, sweep.draw_weights
        )
        schema = "address int, further binary, tallies binary, tables long"
        bigram_states.append(
            write_scratch_table(
                process_shard_messages(
                    draws, repeats, shard_count, sweep.reseat_contexts, schema
                ),
                "seating",
            )
        )
        sweep = replace(
            sweep,
            customers=bigram_count + _sum_columns(bigram_states[-1].rows, "tables")[0],
        )
        deltas = route_records_by_key(
            bigram_states[-1].rows, "tallies", _WORD_COUNTS_DTYPE, shard_count
        )
        previous_words = words
        words = write_scratch_table(
            process_shard_messages(
                deltas,
                previous_words.rows,
                shard_count,
                sweep.reseat_parent,
                _WORD_SHARD_SCHEMA,
            ),
            "words",
        )
        previous_words.discard()
        sweep = replace(sweep, tables=_sum_columns(words.rows, "tables")[0])
        floors.append(sweep.floor)

    sampled_states = reduce(
        DataFrame.union,
        (state.rows.select("address", "further") for state in bigram_states[burn_in:]),
    )
    schema = "address int, keys binary, entries binary"
    bigram_entries = (
        group_by_shard(
            bigrams.rows.select("address", "singles", "repeat_keys", "repeats"),
            shard_count,
        )
        .cogroup(group_by_shard(sampled_states, shard_count))
        .applyInArrow(
            lambda shard, table_samples: _average_bigrams(
                shard, table_samples, discount
            ),
            schema,
        )
    )
    word_entries = words.rows.mapInArrow(
        partial(_average_words, shard_count=shard_count, samples=samples), schema
    )
    model_df = write_scratch_table(
        bigram_entries.unionByName(word_entries), "language_model"
    ).rows
    for scratch in (bigrams, words, *bigram_states):
        scratch.discard()
    floor = float(np.mean(floors[burn_in:]))
    return LanguageModel(
        model_df,
        ModelParams(shard_count, token_count, vocab_size, discount, strength, floor),
    )
