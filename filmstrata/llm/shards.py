"""Tables range-partitioned into shards by 64-bit key, and the messages that route records to those shards.

With one row per n-gram, Spark's row overhead would be several times the size of the data. Instead, each task packs
all its records for a shard into a single message row, and Spark shuffles and groups those rows. Tasks pre-aggregate
by key, so even the hottest key produces only one record per sender.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from filmstrata.llm.arrays import to_binary_array, flatten_binary, run_offsets
from filmstrata.session import get_shuffle_partitions

MESSAGE_SCHEMA = "address int, sender int, records binary"
KEY_DTYPE = np.dtype([("key", "u8")])

_HEADER_BYTES = 8
# Lookups and updates shuffle only part of a shard, so each task can process several.
_SMALL_SHARDS_PER_TASK = 4


def compress_array(array: np.ndarray) -> bytes:
    """Compress ``array`` with zstd, splitting it into byte planes first so that small numbers compress better."""
    planes = (
        np.ascontiguousarray(array)
        .view(np.uint8)
        .reshape(-1, array.itemsize)
        .T.tobytes()
    )
    return len(planes).to_bytes(_HEADER_BYTES, "little") + pa.compress(
        planes, "zstd", asbytes=True
    )


def decompress_array(compressed: bytes | None, dtype: np.dtype | str) -> np.ndarray:
    if compressed is None:
        return np.zeros(0, dtype)
    planes = pa.decompress(
        compressed[_HEADER_BYTES:],
        int.from_bytes(compressed[:_HEADER_BYTES], "little"),
        "zstd",
    )
    return (
        np.frombuffer(planes, np.uint8)
        .reshape(np.dtype(dtype).itemsize, -1)
        .T.flatten()
        .view(dtype)
    )


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given fields, filling all other fields with zeros."""
    result = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * shard_count >> 32).astype(np.int32)


def build_messages(
    shard_ids: np.ndarray, sender: int, **payloads: np.ndarray
) -> pa.RecordBatch:
    """Build one message for each run of equal ``shard_ids``."""
    runs = run_offsets(shard_ids)
    headers = {
        "address": shard_ids[runs[:-1]],
        "sender": np.full(len(runs) - 1, sender, np.int32),
    }
    return pa.record_batch(
        headers
        | {name: to_binary_array(values, runs) for name, values in payloads.items()}
    )


def group_by_shard(
    df: DataFrame, shard_count: int, shards_per_task: int = 1
) -> GroupedData:
    """Group by ``address``, assigning shards to partitions round-robin. Hashing groups this large would cause skew."""
    spark = df.sparkSession
    target_partitions = min(
        math.ceil(shard_count / shards_per_task), get_shuffle_partitions(spark)
    )
    partition_count = min(
        max(target_partitions, spark.sparkContext.defaultParallelism), shard_count
    )
    return df.repartitionById(partition_count, "address").groupBy("address")


def _cogroup_by_shard(
    shards: DataFrame, messages: DataFrame, shard_count: int
) -> PandasCogroupedOps:
    shards, messages = (
        group_by_shard(df, shard_count, _SMALL_SHARDS_PER_TASK)
        for df in (shards, messages)
    )
    return shards.cogroup(messages)


def map_rows_to_messages(
    df: DataFrame, emit_messages: Callable[[dict], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Apply ``emit_messages`` to each row and return the resulting messages."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(len(batch)):
                yield from emit_messages(batch.slice(row_idx, 1).to_pylist()[0])

    return df.mapInArrow(process_batches, MESSAGE_SCHEMA)


def route_records_by_key(
    df: DataFrame, column: str, dtype: np.dtype, shard_count: int
) -> DataFrame:
    """Split each row's compressed, key-sorted records in ``column`` into messages for the shards owning those keys."""

    def emit_messages(row: dict) -> Iterator[pa.RecordBatch]:
        payload = decompress_array(row[column], dtype)
        yield build_messages(
            get_shard_ids(payload["key"], shard_count), row["address"], records=payload
        )

    return map_rows_to_messages(df.select("address", column), emit_messages)


def process_shard_messages(
    messages: DataFrame,
    shards: DataFrame,
    shard_count: int,
    handler: Callable[[dict, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``handler`` with each shard row and the bytes of its messages, concatenated in sender order."""

    def process_shard(shard_row: pa.Table, shard_messages: pa.Table) -> pa.Table:
        return handler(
            shard_row.to_pylist()[0],
            flatten_binary(
                shard_messages.sort_by("sender")["records"].combine_chunks()
            )[0],
        )

    return _cogroup_by_shard(shards, messages, shard_count).applyInArrow(
        process_shard, schema
    )


def lookup_sharded_values(
    requests: DataFrame,
    shards: DataFrame,
    shard_count: int,
    read_shard: Callable[[dict], tuple[np.ndarray, np.ndarray]],
    *,
    copies: int = 1,
) -> DataFrame:
    """Look up the keys in each request and return a response message with their values, or zero for missing keys.

    ``read_shard`` returns the sorted keys and the values for a row of ``shards``. Each shard has ``copies``
    replicas, and requests are distributed across them by sender.
    """

    def lookup_in_shard(
        group_key: tuple, shard_row: pa.Table, shard_requests: pa.Table
    ) -> pa.Table:
        address = group_key[0].as_py() % shard_count
        shard = (
            shard_row.to_pylist()[0]
            if len(shard_row)
            else dict.fromkeys(shard_row.column_names)
        )
        keys, values = read_shard(shard | {"address": address})
        requested_keys, offsets = flatten_binary(
            shard_requests["records"].combine_chunks()
        )
        requested_keys = requested_keys.view(np.uint64)
        keys = np.append(keys, np.uint64(0))
        indices = np.searchsorted(keys[:-1], requested_keys)
        indices[keys[indices] != requested_keys] = len(values)
        payloads = to_binary_array(
            np.append(values, np.zeros(1, values.dtype)).take(indices),
            offsets // KEY_DTYPE.itemsize,
        )
        columns = [
            shard_requests["sender"],
            np.full(len(shard_requests), address, np.int32),
            payloads,
        ]
        return pa.table(columns, ["address", "sender", "records"])

    address = F.col("address")
    total_replicas = copies * shard_count
    shards = shards.withColumn(
        "address",
        F.explode(F.sequence(address, F.lit(total_replicas - 1), F.lit(shard_count))),
    )
    requests = requests.withColumn(
        "address", address + shard_count * (F.col("sender") % copies)
    )
    return _cogroup_by_shard(shards, requests, total_replicas).applyInArrow(
        lookup_in_shard, MESSAGE_SCHEMA
    )
