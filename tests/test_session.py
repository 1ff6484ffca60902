from functools import partial
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import SparkSession

from filmstrata import filesystem
from filmstrata.concurrency import run_concurrently
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.session import ObjectStore, build_session
from filmstrata.sinks.tables import Layer
from filmstrata.workspace import (
    ScratchFolder,
    ScratchTable,
    scratch_scope,
    get_checkpoint_folder,
)
from tests.support import local_path


def make_fake_cluster_session(settings: dict):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_session_requires_checkpoint_folder():
    assert (
        get_checkpoint_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(make_fake_cluster_session({}))


def test_scratch_table_uses_checkpoint_folder_and_deletes_only_its_own_files(spark):
    retained = ScratchTable(spark.range(5), "numbers")
    discarded = ScratchTable(spark.range(7), "numbers")
    files = [local_path(path) for path in discarded.rows.inputFiles()]
    assert all(
        path.is_relative_to(local_path(get_checkpoint_folder(spark))) for path in files
    )
    discarded.discard()
    assert files and not any(path.exists() for path in files)
    assert (retained.count, retained.rows.count(), discarded.count) == (5, 5, 7)


def test_scratch_scope_deletes_only_temporary_folders_created_inside_it(
    spark, tmp_path
):
    outer_folder = ScratchFolder(spark, "earlier")
    with scratch_scope():
        scoped_folder = ScratchFolder(spark, "inside")
        (thread_folder,) = run_concurrently(
            spark, [lambda: ScratchFolder(spark, "job")]
        )
        persistent_folder = ScratchFolder(spark, "kept", keep_in=str(tmp_path))
    folders = outer_folder, scoped_folder, thread_folder, persistent_folder
    assert [local_path(folder.path).exists() for folder in folders] == [
        True,
        False,
        False,
        True,
    ]


def test_write_marker_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "new folder" / "marker.json")
    assert filesystem.read_marker(spark, path) is None
    for content in ({"text": "\U0001f3ac" * 100}, {"text": None}):
        filesystem.write_marker(spark, path, content)
        assert filesystem.read_marker(spark, path) == content
    assert filesystem.list_child_names(spark, str(tmp_path / "new folder")) == [
        "marker.json"
    ]


def test_concurrent_job_failure_is_raised_after_other_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(10).count())]
        )
    assert results == [10]


def test_failed_step_blocks_only_downstream_steps(spark, tmp_path):
    executed = []
    journal = Journal(spark, str(tmp_path))
    steps = {
        step: partial(executed.append, step)
        for step in ("first", "second", "third", "apart")
    }
    dependencies = {"second": ["first"], "third": ["second"]}
    with pytest.raises(ZeroDivisionError):
        run_steps(spark, steps | {"second": lambda: 1 / 0}, journal, dependencies)
    assert set(executed) == journal.finished() == {"first", "apart"}
    run_steps(spark, steps, journal, dependencies)
    assert executed[2:] == ["second", "third"]


def test_object_store_uses_caller_settings_and_omits_secret_from_repr():
    # The endpoint and credentials are dummy test values.
    store = ObjectStore("http://store.example:9000", "made-up-key", "made-up-secret")
    assert store.settings()["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert store.settings()["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    assert "made-up-secret" not in repr(store)
    assert not any(
        "key" in name for name in ObjectStore("https://store.example").settings()
    )


def test_metastore_uri_enables_hive_catalog():
    with mock.patch.object(
        SparkSession.Builder, "getOrCreate", autospec=True
    ) as mock_get_or_create:
        build_session(metastore_uri="thrift://metastore.example:9083")
    settings = mock_get_or_create.call_args.args[0]._options
    assert (
        settings["spark.hadoop.hive.metastore.uris"]
        == "thrift://metastore.example:9083"
    )
    assert settings["spark.sql.catalogImplementation"] == "hive"


def test_layer_constructor_makes_no_session_calls():
    session = mock.Mock()
    Layer(session, "database", "folder")
    assert not session.mock_calls
