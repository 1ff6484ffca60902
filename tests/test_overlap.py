from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from filmstrata.operators.overlap import find_overlapping_sets, find_similar_sets
from tests.support import bag, create_df


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    rng = Random(3)
    weights = [1 / rank for rank in range(1, 61)]
    random_sets = {
        set_id: set(rng.choices(range(60), weights, k=rng.randint(1, 14)))
        for set_id in range(150)
    }
    return random_sets | {150: set(range(60)), 151: random_sets[0], 152: {99}}


def make_members_df(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return create_df(
        spark, "set_id int, item int", [*rows, *rows[:50], (None, 1), (1, None)]
    )


@pytest.mark.parametrize("at_least", [2, 3, 5])
def test_overlapping_sets_match_brute_force(spark, sets, at_least):
    item_values = {item: item * 7 % 11 for item in range(0, 60, 2)}
    expected = []
    for a, b in combinations(sets, 2):
        if len(shared := sets[a] & sets[b]) >= at_least:
            shared_values = [
                item_values[item] for item in shared if item in item_values
            ]
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    min(shared_values, default=None),
                    max(shared_values, default=None),
                )
            )
    actual_df = find_overlapping_sets(
        make_members_df(spark, sets),
        create_df(spark, "item int, value int", item_values.items()),
        at_least,
    )
    assert expected and bag(actual_df) == bag(expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(1, 2), Fraction(1)])
def test_similar_sets_match_brute_force(spark, sets, threshold):
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
        if min(len(sets[a]), len(sets[b])) >= 2
        and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert expected and bag(
        find_similar_sets(make_members_df(spark, sets), threshold, min_size=2)
    ) == bag(expected)


def test_item_shared_by_all_sets_does_not_cause_quadratic_join(spark):
    """Self-joining the 100,000 sets on their common item would produce five billion rows."""
    pair_id = F.floor(F.col("id") / 2)
    members_df = spark.range(100_000).select(
        "id", F.explode(F.array(F.lit(-1), 2 * pair_id, 2 * pair_id + 1))
    )
    members_df = members_df.toDF("set_id", "item")
    assert (
        find_overlapping_sets(
            members_df, create_df(spark, "item long, value int", []), 3
        ).count()
        == 50_000
    )
    assert find_similar_sets(members_df, Fraction(1, 2)).count() == 50_000


def test_rejects_thresholds_below_minimum(spark, sets):
    members_df = make_members_df(spark, sets)
    with pytest.raises(ValueError):
        find_overlapping_sets(members_df, members_df, 1)
    with pytest.raises(ValueError):
        find_similar_sets(members_df, Fraction(0))
