"""Tests that compare sketch estimates with exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from filmstrata.sketches import queries
from filmstrata.sketches.distributions import frequent_people
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import CORE_FEEDS
from tests.support import get_genres_by_title


@pytest.fixture(params=["odd", "sample", "empty"])
def extracts(request) -> Extracts:
    return request.getfixturevalue(request.param)


def approx_count(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2 if exact_count else 0)


def test_column_profile(extracts):
    expected = {}
    for feed in CORE_FEEDS:
        for column, values in extracts.delivered(feed).toArrow().to_pydict().items():
            non_missing = [value for value in values if value not in (None, "", "\\N")]
            max_length = max(map(len, non_missing), default=None)
            expected[feed.table, column] = (
                len(non_missing),
                len(values) - len(non_missing),
                max_length,
                approx_count(len(set(non_missing))),
            )
    actual = queries.approx_column_profile(extracts.spark, extracts.folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_distinct_people_by_genre_and_year_with_genre_rollup(extracts):
    genres = get_genres_by_title(extracts)
    years = dict(extracts.titles.select("tconst", "startYear").dropna().collect())
    people_by_group = defaultdict(set)
    for tconst, nconst in (
        extracts.credits.select("tconst", "nconst").dropna().collect()
    ):
        for genre in genres[tconst] if tconst in years else ():
            people_by_group[genre, years[tconst]].add(nconst)
            people_by_group[genre, None].add(nconst)
    actual = queries.approx_people_by_genre_year(
        extracts.spark, extracts.folder
    ).collect()
    assert {row[:2]: row.people_estimate for row in actual} == {
        key: approx_count(len(ids)) for key, ids in people_by_group.items()
    }


def test_vote_percentile_rank_error_is_within_half_a_percent(extracts):
    votes = defaultdict(list)
    for row in (
        extracts.titles.join(extracts.ratings.dropna(subset="numVotes"), "tconst")
        .distinct()
        .collect()
    ):
        votes[row.titleType].append(row.numVotes)
    actual = queries.approx_vote_quantiles(extracts.spark, extracts.folder).collect()
    assert Counter(row.titleType for row in actual) == dict.fromkeys(votes, 5)
    for title_type, percentile, title_count, estimate in actual:
        assert title_count == len(votes[title_type]) and estimate in votes[title_type]
        assert (
            sum(value < estimate for value in votes[title_type])
            <= (percentile + 0.5) / 100 * title_count
        )
        assert (
            sum(value <= estimate for value in votes[title_type])
            >= (percentile - 0.5) / 100 * title_count
        )


def assert_frequent_people(actual, credits_df):
    exact_counts = Counter(
        map(tuple, credits_df.select("category", "nconst").dropna().collect())
    )
    category_totals = Counter(category for category, _ in exact_counts.elements())
    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * category_totals[key[0]]
    } <= {row[:2] for row in actual}
    for category, nconst, total, estimate in actual:
        assert (
            total == category_totals[category]
            and exact_counts[category, nconst] >= 0.001 * total
        )
        assert abs(estimate - exact_counts[category, nconst]) <= 0.001 * total


def test_frequent_people(extracts):
    assert_frequent_people(
        queries.approx_frequent_people(extracts.spark, extracts.folder).collect(),
        extracts.credits,
    )


def test_frequent_people_when_cardinality_exceeds_sketch_capacity(spark):
    long_tailed_id = F.floor(F.pow(F.lit(1e9), F.rand(seed=5))).cast("string")
    credits_df = spark.range(120_000).select(
        F.lit("actor").alias("category"), long_tailed_id.alias("nconst")
    )
    actual = frequent_people(credits_df).collect()
    assert len(actual) > 20
    assert_frequent_people(actual, credits_df)
