from itertools import accumulate, groupby
from random import Random

from pyspark.sql import functions as F

from filmstrata.operators.ranking import SortedGroups, number_rows, top_per_group
from tests.support import bag, configured, create_df, get_query_plan

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_number_rows_uses_code_point_order_across_partitions(spark):
    prefixes = ["a", "B", " ", "\N{FULLWIDTH TILDE}", "\U0001f3ac"]
    words = [f"{prefix}{i}" for prefix in prefixes for i in range(200)]
    Random(1).shuffle(words)
    with configured(spark, NO_COALESCE_SETTINGS):
        numbered_df = number_rows(
            create_df(spark, "word string", zip(words)), ["word"], "id", first=10
        )
        assert bag(numbered_df) == bag(
            (word, row_number) for row_number, word in enumerate(sorted(words), 10)
        )
    assert len(numbered_df.inputFiles()) == 8


def test_number_rows_handles_empty_input(spark):
    assert (
        number_rows(create_df(spark, "word string", []), ["word"], "id").collect() == []
    )


def test_window_functions_span_slice_boundaries_in_large_group(spark):
    rng = Random(2)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, f"g{n % 40}"]), n, rng.choice([None, n]))
        for n in range(900)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or "", row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        values = [value for *_, value in group]
        window_rows = zip(
            accumulate(position for _, position, _ in group),
            [None, *values],
            [*values[1:], None],
        )
        expected += [
            row + window_values for row, window_values in zip(group, window_rows)
        ]

    with configured(spark, NO_COALESCE_SETTINGS):
        groups = SortedGroups.of(
            create_df(spark, "name string, place int, value int", rows),
            ["name"],
            ["place"],
        )
        actual = groups.with_columns(
            running={"total": F.col("place")},
            previous={"before": F.col("value")},
            following={"after": F.col("value")},
        )
        assert (
            groups.sliced.where("name = 'hot'").select("_slice").distinct().count() >= 5
        )
        assert bag(actual.rows) == bag(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).withColumn("parity", F.col("id") % 2)
    top_df = top_per_group(df, ["parity"], [F.desc("id")], 2)
    assert "Partial" in get_query_plan(top_df)
    assert bag(top_df) == bag([(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
