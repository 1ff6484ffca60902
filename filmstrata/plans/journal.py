"""Persistent record of a run's completed steps, used to resume the run."""

import logging
import time
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import SparkSession

from filmstrata import filesystem
from filmstrata.concurrency import run_concurrently
from filmstrata.workspace import scratch_scope

_log = logging.getLogger(__name__)

_SUFFIX = ".done"


@dataclass(frozen=True)
class Journal:
    """Stores one marker file per completed step. Use a new ``folder`` for each run, or reuse one to resume its run."""

    spark: SparkSession
    folder: str

    @classmethod
    def of_run(cls, spark: SparkSession, root: str, run_id: str) -> "Journal":
        """Return the journal for ``run_id``, stored alongside the lakehouse layers under ``root``."""
        return cls(spark, filesystem.join(root, "_runs", run_id))

    def finished(self) -> set[str]:
        names = filesystem.list_child_names(self.spark, self.folder)
        return {name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)}

    def record(self, step: str, elapsed_seconds: float) -> None:
        entry = {
            "finished_at": datetime.now(UTC).isoformat(),
            "seconds": round(elapsed_seconds, 3),
        }
        filesystem.write_marker(
            self.spark, filesystem.join(self.folder, step + _SUFFIX), entry
        )


def _run_step(
    spark: SparkSession,
    step: str,
    step_fn: Callable[[], object],
    journal: Journal | None,
) -> None:
    spark.sparkContext.setJobDescription(step)
    start_time = time.monotonic()
    try:
        with scratch_scope():
            step_fn()
    except Exception:
        _log.error("%s failed", step)
        raise
    elapsed_seconds = time.monotonic() - start_time
    _log.info("%s finished in %.1f s", step, elapsed_seconds)
    if journal:
        journal.record(step, elapsed_seconds)


def run_steps(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    journal: Journal | None,
    dependencies: Mapping[str, Collection[str]] | None = None,
) -> None:
    """Run steps concurrently, skipping those that the journal records as completed.

    A step starts once all its ``dependencies`` have succeeded. They must be listed before it in ``steps``.
    """
    completed = journal.finished() if journal else set()
    futures: dict[str, Future[bool]] = {
        step: Future() for step in steps if step not in completed
    }

    def run_after_dependencies(step: str) -> None:
        succeeded = False
        try:
            if all(
                futures[dep].result()
                for dep in (dependencies or {}).get(step, ())
                if dep not in completed
            ):
                _run_step(spark, step, steps[step], journal)
                succeeded = True
        finally:
            futures[step].set_result(succeeded)

    run_concurrently(spark, [partial(run_after_dependencies, step) for step in futures])
