"""Size estimates that use Spark's plan statistics without triggering a job."""

import math

from pyspark.sql import DataFrame

from filmstrata.session import get_shuffle_partitions

# Parallelism for inputs small enough to be scanned by a single task.
SMALL_INPUT_TASKS = 8

_BUCKET_BYTES = 256 << 20
_MIN_BUCKETS = 4
_MAX_BUCKETS = 16384

# Approximate ratio of a row's size in a hash table to its size in a Parquet file.
_MEMORY_EXPANSION_FACTOR = 32
_MIN_TASK_BYTES = 256 << 10


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its input files, is within the broadcast threshold."""
    return (
        _estimate_plan_bytes(df._jdf.queryExecution().optimizedPlan())
        <= _get_sql_conf(df).autoBroadcastJoinThreshold()
    )


def estimate_input_bytes(df: DataFrame) -> int | None:
    """Return the total size of the sources that ``df`` reads, or ``None`` if it is unknown."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(_estimate_plan_bytes(sources.apply(i)) for i in range(sources.size()))
    return size if size < _get_sql_conf(df).defaultSizeInBytes() else None


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are known to fit in a single scan partition."""
    size = estimate_input_bytes(df)
    return size is not None and size <= _get_sql_conf(df).filesMaxPartitionBytes()


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks are needed for each to aggregate or sort its partition of ``df`` in memory.

    Adaptive query execution sizes tasks by compressed bytes, which puts millions of narrow rows into each.
    """
    size = estimate_input_bytes(df)
    if size is None:
        return get_shuffle_partitions(df.sparkSession)
    tasks_for_memory = math.ceil(
        size * _MEMORY_EXPANSION_FACTOR / _get_sql_conf(df).filesMaxPartitionBytes()
    )
    tasks_for_parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, 1 + size // _MIN_TASK_BYTES
    )
    return min(max(tasks_for_memory, tasks_for_parallelism), _MAX_BUCKETS)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count: about one per 256 MB of input, or one per shuffle partition if the size is unknown."""
    size = estimate_input_bytes(df)
    if size is None:
        return get_shuffle_partitions(df.sparkSession)
    return min(max(math.ceil(size / _BUCKET_BYTES), _MIN_BUCKETS), _MAX_BUCKETS)
