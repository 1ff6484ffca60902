import shutil
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F
from filmstrata.sinks.partitions import PartitionedTable
from filmstrata.sinks.tables import Layer, cluster_by_columns, save_table
from filmstrata.workspace import materialize
from tests.support import bag, configured, data_files, create_df, get_query_plan

SCHEMA = "id int, kind string, year int"
ROWS = [
    (1, "movie", 2010),
    (2, "movie", None),
    (3, None, 2010),
    (4, "it's a/b=c %", -5),
]
PARTITION_COLUMNS = ["kind", "year"]


def reopen_layer(layer: Layer) -> Layer:
    """Simulate opening the layer in a new session without a metastore: same folder, no catalog entries."""
    return replace(layer, database=f"{layer.database}_later")


def test_write_creates_external_snappy_parquet_table_in_its_own_folder(spark, layer):
    stored_df = layer.write(
        "things",
        create_df(spark, SCHEMA, ROWS).select("year", "kind", "id"),
        partition_by=PARTITION_COLUMNS,
    )
    assert bag(stored_df) == bag(ROWS)
    assert {
        table.name: table.tableType
        for table in spark.catalog.listTables(layer.database)
    } == {"things": "EXTERNAL"}
    assert [
        name.endswith(".snappy.parquet")
        for name in data_files(layer.location("things"))
    ] == [True] * 4
    assert bag(reopen_layer(layer).read("things")) == bag(ROWS)


def test_write_replaces_all_partitions_even_in_dynamic_overwrite_mode(spark, layer):
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in (ROWS, ROWS[:1], []):
            assert bag(
                layer.write(
                    "things",
                    create_df(spark, SCHEMA, rows),
                    partition_by=PARTITION_COLUMNS,
                )
            ) == bag(rows)
            assert len(data_files(layer.location("things"))) == len(rows)


def test_failed_write_preserves_previous_table_state(spark, layer):
    def run_failing_write():
        with pytest.raises(Exception, match="broken"):
            layer.write(
                "things",
                spark.range(99).where("if(id < 98, true, raise_error('broken'))"),
            )

    run_failing_write()
    assert not layer.has("things") and layer.tables() == []
    for row_count in (3, 2):
        layer.write("things", spark.range(row_count))
        run_failing_write()
        assert layer.read("things").count() == row_count
    assert reopen_layer(layer).read("things").count() == 2


def test_read_sees_writes_from_another_session(spark, layer):
    for row_count in (3, 5, 7):
        reopen_layer(layer).write("things", spark.range(row_count))
        assert layer.read("things").count() == row_count


def test_append_matches_columns_by_name_and_evolves_schema_without_rewrite(
    spark, layer
):
    layer.write(
        "things", create_df(spark, SCHEMA, ROWS[:1]), partition_by=PARTITION_COLUMNS
    )
    original_files = data_files(layer.location("things"))
    new_df = create_df(
        spark, "year int, note string, kind string, id int", [(1999, "new", "tv", 9)]
    )
    stored_df = layer.append("things", new_df)
    expected = bag([(1, None, "movie", 2010), (9, "new", "tv", 1999)])
    assert bag(stored_df) == bag(reopen_layer(layer).read("things")) == expected
    assert original_files.items() < data_files(layer.location("things")).items()


def test_bucketed_tables_join_without_shuffle_in_new_session(spark, layer, large):
    for table in ("left", "right"):
        layer.write_bucketed(
            table, spark.range(100).withColumn(table, -F.col("id")), "id", 4
        )
    joined_df = (
        reopen_layer(layer).read("left").join(reopen_layer(layer).read("right"), "id")
    )
    assert "Exchange" not in get_query_plan(joined_df)
    assert bag(joined_df) == bag((i, -i, -i) for i in range(100))
    assert len(data_files(layer.location("left"))) == 4


def test_save_table_supports_save_mode_and_file_format(spark, layer):
    layer.create_database()
    table_name = layer.sql_name("things")
    df = create_df(spark, SCHEMA, ROWS)
    for mode, copies in [
        ("overwrite", 1),
        ("append", 2),
        ("ignore", 2),
        ("overwrite", 1),
    ]:
        save_table(
            df,
            table_name,
            path=layer.path("things"),
            mode=mode,
            file_format="json",
            partition_by=["year"],
        )
        assert bag(spark.table(table_name)) == bag(ROWS * copies)


def test_clustering_limits_file_count_and_splits_skewed_partition(spark, layer):
    df = spark.range(30_000).withColumn(
        "year", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 40)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "2000"}):
        layer.write("things", cluster_by_columns(df, ["year"]), partition_by=["year"])
    files = data_files(layer.location("things"))
    assert len(files) < 21 + 8
    assert sum(name.startswith("year=0/") for name in files) >= 4


def test_clustering_uses_aqe_rebalance_for_large_inputs(spark):
    df = materialize(spark.range(30_000), "rows")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1kb"}):
        assert "REBALANCE_PARTITIONS_BY_COL" in get_query_plan(
            cluster_by_columns(df, ["id"])
        )


@pytest.fixture
def things(spark, layer) -> PartitionedTable:
    layer.write(
        "things", create_df(spark, SCHEMA, ROWS), partition_by=PARTITION_COLUMNS
    )
    return PartitionedTable(layer, "things")


def test_replace_drops_emptied_partitions_and_preserves_others(spark, layer, things):
    untouched_files = {
        name: mtime
        for name, mtime in data_files(layer.location("things")).items()
        if "movie/year=2010" in name
    }
    target_partitions = {row[1:] for row in ROWS[1:]}
    things.replace(
        target_partitions,
        things.rows(target_partitions).where("id = 3").withColumn("id", F.lit(30)),
    )
    assert (
        bag(things.rows())
        == bag(reopen_layer(layer).read("things"))
        == bag([ROWS[0], (30, None, 2010)])
    )
    assert spark.sql(f"SHOW PARTITIONS {layer.sql_name('things')}").count() == 2
    assert (
        untouched_files
        and untouched_files.items() < data_files(layer.location("things")).items()
    )


def test_adds_and_drops_partitions_in_bulk(spark, things):
    new_rows = [(i, f"kind {i % 3}", i) for i in range(12)]
    partitions = things.put(create_df(spark, SCHEMA, new_rows))
    assert bag(things.rows()) == bag(ROWS + new_rows)
    things.replace(partitions, create_df(spark, SCHEMA, new_rows[:6]))
    assert bag(things.rows()) == bag(ROWS + new_rows[:6])


def test_replace_failing_during_computation_leaves_table_unchanged(layer, things):
    with pytest.raises(Exception, match="broken"):
        things.replace(
            {("movie", 2010)}, things.rows().withColumn("id", F.raise_error("broken"))
        )
    assert bag(PartitionedTable(layer, "things").rows()) == bag(ROWS)


def test_replace_interrupted_during_publish_is_completed_on_reopen(layer, things):
    moved_df = things.rows({("movie", None)}).withColumn("year", F.lit(1999))
    with mock.patch.object(
        things, "_remove", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        things.replace({("movie", None)}, moved_df, batch_id=7)
    recovered = PartitionedTable(reopen_layer(layer), "things")
    assert bag(recovered.rows()) == bag([ROWS[0], (2, "movie", 1999), *ROWS[2:]])
    assert recovered.has_applied(7)
