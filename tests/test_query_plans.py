"""Query plan tests for scan and shuffle behavior, which cannot be verified from results on small tables."""

import re
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmstrata.layers import gold
from filmstrata.layers.queries import scan_partition_pruned, serve_dim_peoples
from filmstrata.marts import queries as marts
from filmstrata.quality import queries as quality
from filmstrata.sources.feeds import FILE_FEEDS
from filmstrata.workspace import materialize
from tests.support import configured, local_path, get_query_plan


def columns_read(plan: str) -> set[frozenset[str]]:
    return {
        frozenset(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    }


@pytest.mark.parametrize("feed", FILE_FEEDS, ids=lambda feed: feed.table)
def test_feed_type_casting_uses_no_shuffle_or_python_udf(odd, feed):
    assert not re.search("Exchange|Python", get_query_plan(odd.typed(feed)))


def test_filtered_fact_scan_prunes_partitions_and_columns(spark, odd):
    plan = get_query_plan(scan_partition_pruned(spark, odd.folder))
    assert re.search(
        r"PartitionFilters: .*titleType#\d+ = movie.*startYear#\d+ >= 2010.*startYear#\d+ <= 2019",
        plan,
    )
    assert "GreaterThanOrEqual(numVotes,100)" in plan
    assert columns_read(plan) == {
        frozenset({"tconst", "nconst", "averageRating", "numVotes"})
    }


def test_mart_prunes_unused_columns(spark, odd):
    expected = {
        frozenset({"tconst", "genres"}),
        frozenset({"tconst", "averageRating", "numVotes"}),
    }
    assert (
        columns_read(get_query_plan(marts.mart_genre_summary(spark, odd.folder)))
        == expected
    )


def test_people_fact_uses_broadcast_join_without_shuffle(odd):
    plan = get_query_plan(
        gold.people_fact(odd.people, gold.profession_dimension(odd.people))
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "job",
    [
        marts.mart_title_cast,
        marts.mart_title_profiles,
        marts.mart_person_careers,
        quality.dq_rule_violations,
    ],
)
def test_credit_joins_are_salted_and_avoid_single_partition(spark, odd, large, job):
    plan = get_query_plan(job(spark, odd.folder))
    assert re.search(r"hashpartitioning\([nt]const#\d+, _salt", plan)
    assert not re.search("SinglePartition|Cartesian|Broadcast", plan)


@pytest.fixture(scope="module")
def star_with_a_hot_title(spark) -> list:
    """Return skewed inputs for the final fact table: a third of the person-title links reference title 0."""
    title_columns = (
        "primaryTitle",
        "originalTitle",
        "isAdult",
        "endYear",
        "runtimeMinutes",
        *gold.FACT_PARTITIONS,
    )
    table_specs = [
        ("id tconst", "genre_id", "averageRating", "numVotes"),
        ("if(id % 3 = 0, 0, id) people_known_for_title", "nconst", "profession_id"),
        ("id tconst", *title_columns),
    ]
    source_dfs = [
        spark.range(3000).selectExpr(key_expr, *(f"id {name}" for name in columns))
        for key_expr, *columns in table_specs
    ]
    return [materialize(df.coalesce(1), "star") for df in source_dfs]


def test_skewed_title_is_split_across_partitions_before_broadcast_join(
    star_with_a_hot_title,
):
    fact_df = gold.final_fact(*star_with_a_hot_title, cluster_by=gold.FACT_PARTITIONS)
    title_partitions = fact_df.select("tconst", F.spark_partition_id()).collect()
    assert (
        len({partition_id for tconst, partition_id in title_partitions if tconst == 0})
        > 4
    )
    assert "rangepartitioning" not in get_query_plan(fact_df)


def test_only_skewed_title_is_reshuffled_for_salted_join(star_with_a_hot_title, large):
    plan = (
        gold.final_fact(*star_with_a_hot_title)
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    non_skewed_plan, skewed_plan = (
        plan.children().apply(branch).toString() for branch in (0, 1)
    )
    assert non_skewed_plan.count("Exchange") == 3 and "salt" not in non_skewed_plan
    assert "_right_salt" in skewed_plan


def test_served_files_are_range_partitioned_by_sort_key(spark, sample):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = sorted(serve_dim_peoples(spark, sample.folder).inputFiles())
    years_per_file = [
        pq.read_table(local_path(path))["birthYear"].fill_null(-(2**31)).to_pylist()
        for path in files
    ]
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(years_per_file)
    )
    assert max(map(len, years_per_file)) < sum(map(len, years_per_file)) / 4
