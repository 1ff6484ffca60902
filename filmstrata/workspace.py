"""Scratch tables on storage shared by all executors.

Jobs truncate their lineage by writing a Parquet table under ``spark.checkpoint.dir``. The table
survives executor loss and gives Spark accurate size statistics for planning the next step.
"""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from filmstrata import filesystem

_checkpoint_folder_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list["ScratchFolder"]] = ContextVar("made_in_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, which must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    with _checkpoint_folder_lock:
        folder = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if folder:
            return folder
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="filmstrata-"))
        return context.getCheckpointDir()


class ScratchFolder:
    """A new, empty folder with a unique name. The library never deletes any other kind of folder.

    By default it is created in the checkpoint folder and deleted when its ``scratch_scope`` or the application exits.
    If created under ``keep_in``, it persists until explicitly discarded, so a later run can resume unfinished work.
    """

    def __init__(self, spark: SparkSession, label: str, *, keep_in: str | None = None):
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        self.path = filesystem.qualify_path(
            spark, filesystem.join(keep_in or get_checkpoint_folder(spark), self.name)
        )
        self._system, self._location = filesystem.get_filesystem_and_path(
            spark, self.path
        )
        self._system.mkdirs(self._location)
        if keep_in is None:
            self._system.deleteOnExit(self._location)
            _scoped_scratch_folders.get([]).append(self)

    def child(self, *names: str) -> str:
        return filesystem.join(self.path, *names)

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block. Results must be persisted elsewhere."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.discard()


class ScratchTable:
    """A materialized DataFrame: ``rows`` reads it back and ``count`` is the row count observed during the write."""

    def __init__(self, frame: DataFrame, label: str):
        spark = frame.sparkSession
        self._folder = ScratchFolder(spark, label)
        observation = Observation()
        frame.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        ).parquet(self._folder.path)
        self.rows = spark.read.schema(frame.schema).parquet(self._folder.path)
        self.count: int = observation.get["rows"]

    def discard(self) -> None:
        self._folder.discard()


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch folder and return a DataFrame that reads it back."""
    spark = frame.sparkSession
    folder = ScratchFolder(spark, label).path
    frame.write.mode("append").parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
