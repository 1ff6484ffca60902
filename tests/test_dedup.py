from filmstrata.operators.dedup import (
    count_duplicates,
    most_complete_per_key,
    latest_per_key,
)
from tests.support import bag, create_df


def test_latest_per_key_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", None, None, "first"),
        ("a", 2, 1, "tied"),
        ("a", 2, 5, None),
        ("a", 1, 9, "late"),
    ]
    rows = create_df(
        spark,
        "key string, time int, id int, value string",
        [*rows, ("b", None, None, "x")],
    )
    assert bag(latest_per_key(rows, ["key"], ["time", "id"])) == bag(
        [("a", 2, 5, None), ("b", None, None, "x")]
    )


def test_count_duplicates_treats_nulls_as_equal(spark):
    df = create_df(
        spark,
        "key string, value string",
        [("a", None), ("a", None), ("a", "x"), ("A", "x")],
    )
    assert bag(count_duplicates(df)) == bag(
        [("a", None, 2), ("a", "x", 1), ("A", "x", 1)]
    )


def test_keeps_most_complete_row_regardless_of_order_and_duplicates(spark):
    rows = [("k", "z", None), ("k", "a", "b"), ("k", "a", "c"), ("k", None, None)]
    for input_rows in (rows, rows[::-1] + rows[:2] * 3):
        deduplicated_df = most_complete_per_key(
            create_df(spark, "key string, x string, y string", input_rows), ["key"]
        )
        assert bag(deduplicated_df) == bag([("k", "a", "c", len(input_rows), 4)])
