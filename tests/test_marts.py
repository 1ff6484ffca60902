import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmstrata.definitions import load_sql
from filmstrata.marts.chart import sort_key, weighted_rating_chart
from filmstrata.marts.load import MARTS, bucketed_name, load_marts
from filmstrata.marts.queries import mart_weighted_rating_chart
from filmstrata.marts.titles import title_ratings
from filmstrata.operators.sizing import estimate_input_bytes
from filmstrata.quality.queries import dq_rule_violations
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import TITLE_BASICS, TITLE_RATINGS
from tests.catalogue import write_extracts
from tests.comparison import assert_matches_sql
from tests.support import (
    bag,
    configured,
    create_df,
    get_query_plan,
    count_rows_shuffled,
)


def test_stored_marts_match_sql_and_bucketed_join_avoids_shuffle(odd, layer, large):
    load_marts(odd, layer)
    for name in MARTS:
        assert_matches_sql(layer.read(name), load_sql("marts", name), odd.folder)
    titles, ratings = (
        layer.read(bucketed_name(feed)) for feed in (TITLE_BASICS, TITLE_RATINGS)
    )
    assert "Exchange" not in get_query_plan(title_ratings(titles, ratings))


def test_stores_only_selected_marts_and_their_sources(odd, layer):
    load_marts(odd, layer, ["profession_summary"])
    assert layer.tables() == ["name_basics_by_id", "profession_summary"]
    with pytest.raises(ValueError, match="box_office"):
        load_marts(odd, layer, ["box_office"])


def test_bucketed_write_deduplicates_without_extra_shuffle(spark, layer):
    df = spark.range(100).union(spark.range(100))
    assert (
        count_rows_shuffled(spark, lambda: layer.write_bucketed("things", df, "id", 4))
        == 200
    )
    assert bag(layer.read("things")) == bag(spark.range(100))


def test_buckets_are_sized_well_below_max_partition_bytes(spark, odd, layer):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": str(estimate_input_bytes(odd.people)),
        "spark.sql.shuffle.partitions": "16",
    }
    with configured(spark, spark_conf):
        load_marts(odd, layer, ["profession_summary"])
    assert layer.descriptor("name_basics_by_id").buckets == 16
    assert_matches_sql(
        layer.read("profession_summary"),
        load_sql("marts", "profession_summary"),
        odd.folder,
    )


def test_chart_ranks_tie_only_on_exactly_equal_scores(spark):
    # The mean is 6, so the first two score exactly 6.1, and the next two are indistinguishable at double precision.
    ratings = [
        ("6.2", "1000"),
        ("6.3", "500"),
        ("6.1", "2147483647"),
        ("6.1", "2147483646"),
        ("5.3", "1"),
    ]
    ratings = create_df(
        spark,
        TITLE_RATINGS.delivered_schema,
        [(f"tt{n}", *rating) for n, rating in enumerate(ratings)],
    )
    chart = weighted_rating_chart(
        ratings.selectExpr("tconst", "string(null) AS titleType"), ratings
    )
    assert [row.rnk for row in chart.orderBy("tconst").collect()] == [1, 1, 3, 4, 5]


def rated(folder, ratings: list[str]) -> str:
    title_rows = [(f"tt{n}", "movie", *[None] * 7) for n in range(len(ratings))]
    rating_rows = [(f"tt{n}", rating, "10") for n, rating in enumerate(ratings)]
    return write_extracts(
        folder, {"title_basics": title_rows, "title_ratings": rating_rows}
    )


def test_queried_and_stored_charts_rank_arbitrary_precision_ratings(
    spark, layer, tmp_path
):
    ratings = [
        "9" * 60,
        "1000000000000",
        "7.0000000000000001",
        f"7.{'0' * 5000}1",
        "7.0",
        "+07.00",
        "-3",
    ]
    extracts = Extracts(spark, rated(tmp_path, ratings))
    chart = mart_weighted_rating_chart(spark, extracts.folder)
    assert [row.rnk for row in chart.orderBy("tconst").collect()] == [
        1,
        2,
        3,
        4,
        5,
        5,
        7,
    ]
    load_marts(
        extracts,
        layer,
        ["weighted_rating_chart"],
        delivered_ratings=extracts.delivered(TITLE_RATINGS),
    )
    assert bag(layer.read("weighted_rating_chart")) == bag(chart)


def test_ratings_just_out_of_bounds_violate_range_rule(spark, tmp_path):
    folder = rated(
        tmp_path,
        [
            "10.0000001",
            "0.99999999",
            "-5",
            "11",
            " +010.00 ",
            "1",
            "9.999999999",
            "n/a",
        ],
    )
    assert bag(dq_rule_violations(spark, folder)) == bag(
        ("rating_range", f"tt{n}", None) for n in range(4)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.fractions()))
def test_sort_key_preserves_fraction_order(fractions):
    assert sorted(fractions, key=sort_key) == sorted(fractions)
