"""Reduce task sizes for partitioned writes.

A task writing a partitioned table first sorts all of its rows uncompressed. Spark sizes tasks by compressed
bytes, and highly compressible fact table rows take far more space in that sort than in a file or a shuffle.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SPLIT_FACTOR = 4
_SIZE_CONFIG_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

_config_lock = threading.Lock()
_active_writers: Counter = Counter()
_original_sizes: dict[str, dict[str, str | None]] = {}


def _reduce_task_sizes(spark: SparkSession) -> dict[str, str | None]:
    original_config = {key: spark.conf.get(key, None) for key in _SIZE_CONFIG_KEYS}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key in _SIZE_CONFIG_KEYS:
        spark.conf.set(key, max(parse_bytes(spark.conf.get(key)) // _SPLIT_FACTOR, 1))
    return original_config


def _restore_task_sizes(
    spark: SparkSession, original_config: dict[str, str | None]
) -> None:
    for key, value in original_config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def smaller_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce scan and shuffle partition sizes to a quarter of their configured values.

    These settings are session-wide, so concurrent jobs are also affected. The original values are
    restored when the last overlapping context exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    with _config_lock:
        if not _active_writers[session_id]:
            _original_sizes[session_id] = _reduce_task_sizes(spark)
        _active_writers[session_id] += 1
    try:
        yield
    finally:
        with _config_lock:
            _active_writers[session_id] -= 1
            if not _active_writers[session_id]:
                del _active_writers[session_id]
                _restore_task_sizes(spark, _original_sizes.pop(session_id))
