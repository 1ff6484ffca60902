import pytest
from pyspark.sql import functions as F

from filmstrata.operators.joins import (
    HotKeys,
    distinct_with_totals,
    fan_out_join,
    lookup_join,
    prefilter_by_keys,
)
from filmstrata.workspace import materialize
from tests.support import bag, configured, get_query_plan

ROW_COUNT = 30_000
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_df(spark, hot_key: int, value_column: str):
    """Build a DataFrame where a third of the keys are ``hot_key``, a sixth are null, and the rest are the row ID."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, hot_key).when(row_id % 6 != 5, row_id)
    return spark.range(ROW_COUNT).select(key.alias("key"), row_id.alias(value_column))


@pytest.fixture
def lookup(spark):
    return spark.range(1, ROW_COUNT, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )


def largest_task_share(df) -> float:
    partition_sizes = bag(df.select(F.spark_partition_id())).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_get_salt_buckets_by_frequency(spark):
    salt_buckets = HotKeys.find(make_skewed_df(spark, 1, "row"), "key").pieces
    assert set(salt_buckets) == {(1,), (None,)}
    assert salt_buckets[(1,)] > salt_buckets[(None,)] > 1


def test_uniform_or_empty_tables_have_no_hot_keys(spark):
    assert not HotKeys.find(spark.range(ROW_COUNT), "id").pieces
    assert not HotKeys.find(spark.range(0), "id").pieces


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("hot_key", [1, 2], ids=["matched", "unmatched"])
def test_salted_lookup_join_matches_unsalted_join(spark, lookup, how, hot_key):
    df = make_skewed_df(spark, hot_key, "row")
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        assert bag(lookup_join(df, lookup, "key", how)) == bag(
            df.join(lookup, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_fan_out_join_with_skew_on_both_sides_matches_unsalted_join(spark, how):
    left = make_skewed_df(spark, 1, "left")
    right = make_skewed_df(spark, 2, "right").where("right % 5 != 4")
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        assert bag(fan_out_join(left, right, "key", how)) == bag(
            left.join(right, "key", how)
        )


def test_empty_salt_buckets_add_no_rows_to_left_join(spark):
    duplicates_df = spark.range(ROW_COUNT, numPartitions=1).select(
        F.lit(1).cast("long").alias("key"), F.lit("x").alias("value")
    )
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        joined_df = fan_out_join(
            spark.range(2).toDF("key"), duplicates_df, "key", "left"
        )
        assert bag(joined_df) == {(0, None): 1, (1, "x"): ROW_COUNT}


def test_salting_spreads_hot_key_across_partitions(spark, lookup):
    df = make_skewed_df(spark, 1, "row")
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        assert largest_task_share(df.join(lookup, "key")) > 0.5
        assert largest_task_share(lookup_join(df, lookup, "key")) < 0.25
        assert largest_task_share(fan_out_join(lookup, df, "key", "left")) < 0.25


@pytest.mark.parametrize("is_skewed", [False, True])
def test_totals_ignore_duplicates_and_use_window_only_without_skew(spark, is_skewed):
    df = (
        make_skewed_df(spark, 1, "row")
        if is_skewed
        else spark.range(ROW_COUNT).selectExpr("id % 1000 AS key", "id AS row")
    )
    totals_df = df.groupBy("key").agg(F.count("*"), F.min("row"))
    with configured(spark, SHUFFLE_JOIN_SETTINGS):
        actual_df = distinct_with_totals(
            df.union(df), "key", size=F.count("*"), first=F.min("row")
        )
        assert bag(actual_df) == bag(df.join(totals_df, "key"))
        assert largest_task_share(actual_df.where("size > 0")) < 0.25
        assert ("Window" in get_query_plan(actual_df)) != is_skewed


def test_lookup_is_broadcast_only_below_session_threshold(spark, lookup):
    df = make_skewed_df(spark, 1, "row")
    assert "BroadcastHashJoin" in get_query_plan(lookup_join(df, lookup, "key", "left"))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1kb"}):
        assert "Broadcast" not in get_query_plan(lookup_join(df, lookup, "key", "left"))


def test_prefilter_applies_only_when_keys_fit_broadcast_threshold(spark, lookup):
    small_keys_df = materialize(spark.range(5).toDF("key").coalesce(1), "few")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert bag(prefilter_by_keys(lookup, small_keys_df, "key")) == bag(
            [(1, -1), (4, -4)]
        )
        assert (
            prefilter_by_keys(lookup, make_skewed_df(spark, 1, "row"), "key") is lookup
        )


@pytest.mark.parametrize("join", [lookup_join, fan_out_join])
def test_rejects_join_types_incompatible_with_salting(lookup, join):
    with pytest.raises(ValueError, match="full"):
        join(lookup, lookup, "key", "full")
