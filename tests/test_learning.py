"""Each model must outperform a naive baseline on held-out titles, without label leakage."""

from collections import Counter, defaultdict
from itertools import islice
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmstrata.learning import queries, suggestions
from filmstrata.learning.features import is_held_out
from filmstrata.learning.missing_genres import predict_genres
from filmstrata.learning.suggestions import suggest_collaborators
from filmstrata.learning.title_rating import predict_ratings
from tests.support import ReferenceNetwork, bag, create_df, get_genres_by_title


@pytest.fixture(scope="module")
def reported(spark, sample) -> dict[str, tuple]:
    return {
        row.measure: row[1:]
        for row in queries.learn_held_out_scores(spark, sample.folder).collect()
    }


def test_rating_predictions_outperform_mean_baseline(spark, sample, reported):
    predictions = queries.learn_title_rating(spark, sample.folder).toPandas()
    train = predictions[predictions.subset == "train"]
    test = predictions[predictions.subset == "test"]
    estimates = test.predicted_rating, train.actual_rating.mean()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((test.actual_rating - estimate) ** 2)) for estimate in estimates
    )
    assert len(test) >= 200 and predictions.predicted_rating.between(1, 10).all()
    assert rmse <= 0.92 * baseline_rmse
    assert reported["rating_error"] == pytest.approx((len(test), rmse, baseline_rmse))


def test_held_out_ratings_do_not_leak_into_predictions(odd):
    labels = {
        row.tconst: row.averageRating
        for row in odd.ratings.where("averageRating BETWEEN 1 AND 10").collect()
    }
    predictions = predict_ratings(odd.titles, odd.ratings).orderBy("tconst").collect()
    subsets = {tconst: "test" if tconst[-1] in "01" else "train" for tconst in labels}
    assert [row[:3] for row in predictions] == [
        (tconst, subsets.get(tconst, "unlabelled"), labels.get(tconst))
        for tconst in sorted(get_genres_by_title(odd))
    ]
    altered_df = odd.ratings.withColumn(
        "averageRating", F.when(is_held_out(), 1).otherwise(F.col("averageRating"))
    )
    recomputed = predict_ratings(odd.titles, altered_df).orderBy("tconst").collect()
    assert [row.predicted_rating for row in recomputed] == pytest.approx(
        [row.predicted_rating for row in predictions]
    )


def test_predicts_constant_with_one_training_rating_and_null_with_none(
    spark, odd, empty
):
    single_rating_df = create_df(
        spark, "tconst string, averageRating float", [("tt000000002", 6.5)]
    )
    for ratings, expected in [(single_rating_df, 6.5), (empty.ratings, None)]:
        assert {
            row.predicted_rating
            for row in predict_ratings(odd.titles, ratings).collect()
        } == {expected}


def test_rare_feature_affects_prediction_at_high_cardinality(spark):
    titles = spark.range(4002).selectExpr(
        "concat('tt', id, 5) AS tconst",
        "array(if(id < 4000, string(id div 2), 'Rare')) AS genres",
        *(f"1 AS {name}" for name in ("startYear", "isAdult")),
        *(f"'1' AS {name}" for name in ("titleType", "runtimeMinutes")),
    )
    ratings = spark.range(4001).selectExpr(
        "concat('tt', id, 5) tconst", "float(if(id < 4000, 5, 10)) averageRating"
    )
    predictions = dict(
        predict_ratings(titles, ratings, prior_titles=1)
        .select("tconst", "predicted_rating")
        .collect()
    )
    assert predictions["tt40015"] > predictions["tt05"] + 0.2


def test_genre_predictions_outperform_most_frequent_baseline(spark, sample, reported):
    genres = get_genres_by_title(sample)
    train_counts = Counter(
        genre
        for tconst, labels in genres.items()
        if tconst[-1] not in "01"
        for genre in labels
    )
    test = (
        queries.learn_missing_genres(spark, sample.folder)
        .where("subset = 'test'")
        .collect()
    )
    hit_rate = np.mean([row.predicted_genre in genres[row.tconst] for row in test])
    baseline_hit_rate = np.mean(
        [max(train_counts, key=train_counts.get) in genres[row.tconst] for row in test]
    )
    assert len(test) >= 300 and hit_rate >= 0.10 + baseline_hit_rate
    assert reported["genre_hit_rate"] == pytest.approx(
        (len(test), hit_rate, baseline_hit_rate)
    )


def test_held_out_genres_do_not_leak_into_predictions(odd, large):
    genres = get_genres_by_title(odd)
    predictions = predict_genres(odd.titles, odd.credits).collect()
    subsets = {
        tconst: "test" if labels else "unlabelled"
        for tconst, labels in genres.items()
        if not labels or tconst[-1] in "01"
    }
    assert bag(row[:2] for row in predictions) == bag(subsets.items())
    assert {row.predicted_genre for row in predictions} <= set().union(
        *(genres[t] for t in genres if t not in subsets)
    )
    is_test_title = F.col("tconst").isin(
        [tconst for tconst, subset in subsets.items() if subset == "test"]
    )
    altered_df = odd.titles.withColumn(
        "genres", F.when(is_test_title, F.lit(["Leak"])).otherwise(F.col("genres"))
    )
    assert bag(predict_genres(altered_df, odd.credits)) == bag(predictions)


def test_genre_predictions_are_null_without_training_data(odd):
    predictions = predict_genres(odd.titles.where(is_held_out()), odd.credits).collect()
    assert {row.predicted_genre for row in predictions} == {None}


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_segments_are_compact_with_correct_centroid_distances(request, spark, tables):
    extracts = request.getfixturevalue(tables)
    genres = get_genres_by_title(extracts)
    network = ReferenceNetwork(extracts.credits)
    genre_sets_by_person = {
        p: [genres[t] for t in titles if genres.get(t)]
        for p, titles in network.titles_of.items()
    }
    actual = queries.learn_people_segments(spark, extracts.folder).toPandas()
    assert bag(zip(actual.nconst, actual.titles)) == bag(
        (p, len(genre_sets))
        for p, genre_sets in genre_sets_by_person.items()
        if len(genre_sets) >= 3
    )

    genre_names = sorted(set().union(*genres.values()))
    counts = np.array(
        [
            [
                sum(genre in labels for labels in genre_sets_by_person[p])
                for genre in genre_names
            ]
            for p in actual.nconst
        ]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    centroids = np.array(
        [profiles[actual.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert actual.distance.to_numpy() == pytest.approx(
        squared_distances[actual.index, actual.segment], abs=1e-9
    )
    assert np.mean(squared_distances.argmin(axis=1) == actual.segment) >= 0.9
    assert (
        actual.distance.sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def validate_suggestions(suggestions_df, credits) -> dict[str, list[str]]:
    """Return suggestions by director, asserting each has ten distinct new collaborators, or all if fewer exist."""
    network = ReferenceNetwork(credits)
    by_director = defaultdict(list)
    for director, rank, person in sorted(suggestions_df.collect()):
        by_director[director].append(person)
        assert rank == len(by_director[director])
    directors = {
        row.nconst
        for row in credits.where(
            "category = 'director' AND nconst IS NOT NULL"
        ).collect()
    }
    assert set(by_director) <= directors
    for director in directors:
        candidates = network.titles_of.keys() - network.colleagues(director)
        assert (
            len(candidates.intersection(by_director[director]))
            == len(by_director[director])
            == min(10, len(candidates))
        )
    return by_director


def test_collaborator_suggestions_outperform_popularity_baseline(spark, sample):
    train_df = sample.credits.where(~is_held_out())
    by_director = validate_suggestions(
        queries.learn_collaborator_suggestions(spark, sample.folder), train_df
    )
    train_network = ReferenceNetwork(train_df)
    test_network = ReferenceNetwork(sample.credits.where(is_held_out()))
    by_popularity = sorted(train_network.titles_of, key=train_network.busiest_first)
    hits = baseline_hits = 0
    for director, suggested in by_director.items():
        seen, relevant = train_network.colleagues(director), test_network.colleagues(
            director
        )
        hits += len(relevant.intersection(suggested))
        baseline_hits += len(
            relevant.intersection(
                islice((person for person in by_popularity if person not in seen), 10)
            )
        )
    assert len(by_director) >= 500 and hits >= 1.5 * baseline_hits > 0


def test_suggestions_handle_edge_case_rows(odd, large):
    validate_suggestions(suggest_collaborators(odd.credits), odd.credits)


def test_skips_global_fallback_for_directors_with_enough_local_candidates(spark):
    casts = {"1": "abcde", "2": "abcde", "3": "abcde", "4": "abcdeD", "5": "abcdeS"}
    rows = [
        (
            f"tt{community}{title}",
            f"nm{community}{person}",
            "director" if person == "D" else "actor",
        )
        for community in range(3)
        for title, cast in casts.items()
        for person in cast
    ]
    with mock.patch.object(
        suggestions, "_strangers", wraps=suggestions._strangers
    ) as search_spy:
        actual_df = suggest_collaborators(
            create_df(spark, "tconst string, nconst string, category string", rows), 1
        )
    assert bag(actual_df) == bag(
        (f"nm{community}D", 1, f"nm{community}S") for community in range(3)
    )
    assert sum(call.args[2].count() for call in search_spy.call_args_list) == 3


def test_highly_connected_directors_get_remaining_candidates(spark):
    casts = {
        "tt1": range(300),
        "tt2": range(250),
        "tt3": range(280, 400),
        "tt4": range(400, 404),
    }
    titles_by_director = {
        "one": ["tt1"],
        "most": ["tt1", "tt3"],
        "all": list(casts),
        "small": ["tt4"],
    }
    rows = [
        (tconst, f"nm{number}", "actor")
        for tconst, cast in casts.items()
        for number in cast
    ]
    rows += [
        (tconst, director, "director")
        for director, titles in titles_by_director.items()
        for tconst in titles
    ]
    credits = create_df(spark, "tconst string, nconst string, category string", rows)
    suggestions_by_director = validate_suggestions(
        suggest_collaborators(credits), credits
    )
    assert [
        len(suggestions_by_director[director]) for director in titles_by_director
    ] == [10, 5, 0, 10]


@pytest.mark.parametrize("cast_size", [999, 1000])
def test_most_credited_candidates_rank_first_regardless_of_cast_size(spark, cast_size):
    rows = [
        (f"tt{cast}", f"nm{cast}{number:04d}", "actor")
        for cast in (1, 2)
        for number in range(cast_size)
    ]
    rows += [
        ("tt1", "nm10000", "director"),
        *((f"tt3{number}", f"nm2{number:04d}", "actor") for number in range(10)),
    ]
    rows += [(f"tt4{number}", f"nm0{number}", "actor") for number in range(10)]
    actual_df = suggest_collaborators(
        create_df(spark, "tconst string, nconst string, category string", rows)
    )
    assert [row.suggested_nconst for row in sorted(actual_df.collect())] == [
        f"nm2{number:04d}" for number in range(10)
    ]


@pytest.mark.parametrize(
    "job", [queries.learn_people_segments, queries.learn_collaborator_suggestions]
)
def test_empty_credits_produce_empty_result(spark, empty, job):
    assert job(spark, empty.folder).collect() == []
