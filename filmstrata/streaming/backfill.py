"""Backfill a streaming job from historical updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filmstrata import filesystem
from filmstrata.operators.stacking import union_by_name


def backfill(
    start_job: Callable[..., StreamingQuery],
    history_dfs: Sequence[DataFrame],
    landing_path: str,
    num_batches: int = 2,
) -> None:
    """Replay ``history_dfs`` through a job in ``landed_at`` order, split into ``num_batches`` equal time intervals.

    ``start_job`` takes one stream per DataFrame, read from numbered folders under ``landing_path``. The job
    stops after each batch and resumes from its checkpoint for the next.
    """
    spark = history_dfs[0].sparkSession
    paths = [filesystem.join(landing_path, str(i)) for i in range(len(history_dfs))]
    landed_ts = F.unix_micros("landed_at")
    min_ts, max_ts = (
        union_by_name(history_dfs)
        .agg(F.zeroifnull(F.min(landed_ts)), F.zeroifnull(F.max(landed_ts)))
        .first()
    )
    boundaries = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in zip(boundaries, boundaries[1:]):
        for df, path in zip(history_dfs, paths):
            df.where((landed_ts >= start) & (landed_ts < end)).write.mode(
                "append"
            ).parquet(path)
        streams = (
            spark.readStream.schema(df.schema).parquet(p)
            for df, p in zip(history_dfs, paths)
        )
        start_job(*streams).awaitTermination()
