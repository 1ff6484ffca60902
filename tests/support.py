"""Shared test helpers."""

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from pathlib import Path

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmstrata.sources.extracts import Extracts


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_genres_by_title(extracts: Extracts) -> dict[str, set[str]]:
    return {
        row.tconst: set(row.genres or ()) - {""} for row in extracts.titles.collect()
    }


class ReferenceNetwork:
    """Reference implementation of the person-title graph, using Python adjacency sets."""

    def __init__(self, credits: DataFrame):
        self.titles_of = defaultdict(set)
        self.people_of = defaultdict(set)
        for tconst, nconst in credits.select("tconst", "nconst").dropna().collect():
            self.titles_of[nconst].add(tconst)
            self.people_of[tconst].add(nconst)

    def colleagues(self, person: str) -> set[str]:
        """Return everyone credited on the person's titles, including the person."""
        return set().union(
            *(self.people_of[tconst] for tconst in self.titles_of.get(person, ()))
        )

    def busiest_first(self, person: str) -> tuple:
        return -len(self.titles_of[person]), person


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def data_files(uri: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``uri`` to its modification time."""
    root = local_path(uri)
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*.parquet")
    }


def _capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {}
    for job_id in tracker.getJobIdsForGroup(job_group):
        job_stages = {}
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            # In a long session the status store evicts skipped stages first, even recent ones. They wrote no rows.
            with suppress(Py4JJavaError):
                job_stages[stage_id] = status_store.lastStageAttempt(stage_id)
        completed_count = sum(
            stage.status().name() == "COMPLETE" for stage in job_stages.values()
        )
        assert (
            completed_count >= status_store.job(job_id).numCompletedStages()
        ), "Spark forgot a stage that ran"
        stages |= job_stages
    return list(stages.values())


def count_rows_written(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs write to files."""
    return sum(stage.outputRecords() for stage in _capture_stages(spark, action))


def count_rows_shuffled(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records its Spark jobs write."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def get_query_plan(rows: DataFrame) -> str:
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def disable_broadcast_joins(spark: SparkSession) -> AbstractContextManager:
    """Disable broadcast joins so small tables exercise the large-table code paths, including hot key salting."""
    return configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
