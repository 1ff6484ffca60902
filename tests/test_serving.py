from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmstrata.layers.serving import SERVED_TABLES, load_serving
from filmstrata.plans.journal import Journal
from filmstrata.quality.consistency import check_serving_parity
from filmstrata.sinks.tables import Layer
from filmstrata.sinks.targets import (
    CatalogTarget,
    LoadRejectedError,
    ParquetTarget,
    ServedTable,
)
from tests.support import bag, create_df, local_path

GENRES = SERVED_TABLES["dim_genres"]


def genres(spark, *names):
    return create_df(
        spark,
        "genre string, genre_id int",
        [(name, genre_id) for genre_id, name in enumerate(names, 1)],
    )


@pytest.fixture(params=["parquet", "database"])
def target(request, spark, layer):
    target = (
        ParquetTarget(layer)
        if request.param == "parquet"
        else CatalogTarget.embedded(spark)
    )
    target.create_database()
    return target


def test_conform_matches_columns_by_name_and_casts_invalid_numbers_to_null(spark):
    table = ServedTable("runtimes", {"id": "string", "minutes": "int"}, ["id"])
    df = create_df(
        spark,
        "minutes string, extra int, id string",
        [(" 90", 0, "a"), ("90 min", 0, "b")],
    )
    assert bag(table.conform(df)) == bag([("a", 90), ("b", None)])
    with pytest.raises(LoadRejectedError, match="minutes"):
        table.conform(df.drop("minutes"))


def test_failed_loads_keep_existing_rows_and_do_not_affect_next_load(spark, target):
    old_df = genres(spark, "old", "older")
    new_df = genres(spark, "new")
    target.replace(GENRES, old_df, 2)
    failing_df = genres(spark, *"abcdef").where(
        "if(genre_id < 6, true, raise_error('broken'))"
    )
    for df, message in [
        (failing_df, "broken"),
        (genres(spark, "too few"), "expected 6"),
    ]:
        with pytest.raises(Exception, match=message):
            target.replace(GENRES, df, 6)
        assert bag(target.read(GENRES.name)) == bag(old_df)
    target.replace(GENRES, new_df, 1)
    assert bag(target.read(GENRES.name)) == bag(new_df)


def test_no_table_is_published_until_all_are_loaded(spark, target, tmp_path):
    gold = Layer.scratch(spark, "gold")
    tables = ["dim_genres", "dim_professions"]
    journal = Journal(spark, str(tmp_path))
    target.replace(GENRES, genres(spark, "old"), 1)
    for table in tables:
        gold.write(table, genres(spark, "new"))
    with pytest.raises(LoadRejectedError, match="profession"):
        load_serving(gold, target, tables, journal=journal)
    assert journal.finished() == {"serving.dim_genres"}
    assert bag(target.read("dim_genres")) == bag([("old", 1)]) and not target.serves(
        "dim_professions"
    )

    gold.write(
        "dim_professions", genres(spark, "new").toDF("profession", "profession_id")
    )
    load_serving(gold, target, tables, journal=journal)
    for table in tables:
        target.publish(table)
        assert bag(target.read(table)) == bag([("new", 1)])


def test_rejects_row_count_drop_above_max_shrink(spark, target):
    gold = Layer.scratch(spark, "gold")

    def load_genres(*names: str) -> None:
        gold.write(GENRES.name, genres(spark, *names))
        load_serving(gold, target, [GENRES.name], max_shrink=0.25)

    load_genres(*"abcd")
    with pytest.raises(LoadRejectedError, match="from 4 to 2 rows"):
        load_genres(*"ab")
    load_genres(*"abc")
    assert target.read(GENRES.name).count() == 3


def test_rejects_load_with_schema_mismatch(spark, layer):
    with pytest.raises(LoadRejectedError, match="declared"):
        ParquetTarget(layer).replace(
            GENRES, genres(spark, "a").withColumn("genre_id", F.lit("one")), 1
        )


def test_reader_opened_before_replace_sees_previous_snapshot(spark, layer):
    target = ParquetTarget(layer)
    target.replace(GENRES, genres(spark, "old"), 1)
    snapshot_df = target.read(GENRES.name)
    target.replace(GENRES, genres(spark, "new"), 1)
    assert bag(snapshot_df) == bag([("old", 1)])
    reopened_target = ParquetTarget(replace(layer, database=f"{layer.database}_later"))
    assert bag(reopened_target.read(GENRES.name)) == bag([("new", 1)])


def test_served_files_are_sorted_by_declared_key(spark, layer):
    target = ParquetTarget(layer)
    sorted_by_name_df = (
        genres(spark, *map(str, range(500)))
        .repartition(3, "genre")
        .sortWithinPartitions("genre")
    )
    target.replace(GENRES, sorted_by_name_df, 500)
    for path in target.read(GENRES.name).inputFiles():
        ids = pq.read_table(local_path(path))["genre_id"].to_pylist()
        assert ids == sorted(ids)


def test_create_statement_includes_partitioning_and_table_properties(spark):
    properties = {"order_by": "{sort_by}", "split_by": "{partition_by}", "note": "it's"}
    target = CatalogTarget(
        spark, "warehouse", "films", "columnar", properties, partitioned=True
    )
    assert target.create_statement(GENRES, "g") == (
        "CREATE OR REPLACE TABLE `warehouse`.`films`.`g` (`genre` string, `genre_id` int) USING columnar "
        "TBLPROPERTIES ('order_by' = 'genre_id', 'note' = 'it\\'s')"
    )
    statement = target.create_statement(SERVED_TABLES["fact_final"], "f")
    assert "PARTITIONED BY (`titleType`, `startYear`)" in statement
    assert "'split_by' = 'titleType,startYear'" in statement


def test_parity_check_detects_value_moved_to_another_column(spark, layer):
    schema = "nconst string, primaryName string, birthYear int, deathYear int"
    gold = Layer.scratch(spark, "gold")
    target = ParquetTarget(layer)
    gold.write(
        "dim_peoples", create_df(spark, schema, [("nm1", "Ann", 1970, None)] * 2)
    )
    load_serving(gold, target, ["dim_peoples"])
    assert bag(check_serving_parity(gold, target, ["dim_peoples"])) == bag(
        [("dim_peoples", 2, 2, True)]
    )
    gold.write(
        "dim_peoples", create_df(spark, schema, [("nm1", "Ann", None, 1970)] * 2)
    )
    assert bag(check_serving_parity(gold, target, ["dim_peoples"])) == bag(
        [("dim_peoples", 2, 2, False)]
    )
