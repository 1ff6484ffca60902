"""Test the graph algorithms against pure Python reference implementations on the same credits."""

import re
from collections import Counter, defaultdict
from itertools import count
from random import Random

import pytest

from filmstrata.graph import communities
from filmstrata.graph.communities import people_communities
from filmstrata.graph.components import find_connected_components, people_components
from filmstrata.graph.distance import EdgeIndex, distances
from filmstrata.graph.influence import influence_scores
from filmstrata.graph.network import PERSON, CreditNetwork
from tests.support import (
    ReferenceNetwork,
    bag,
    create_df,
    get_query_plan,
    count_rows_shuffled,
)


@pytest.fixture(scope="module")
def network(odd) -> ReferenceNetwork:
    return ReferenceNetwork(odd.credits)


def search(network: ReferenceNetwork, source: str) -> dict[str, tuple]:
    """Run BFS from ``source`` and map each reachable person to their distance and smallest predecessor ID."""
    visited, frontier = {source: (0, None)}, {source}
    for distance in count(1):
        next_frontier = set().union(*map(network.colleagues, frontier)) - set(visited)
        if not next_frontier:
            return visited
        visited |= {
            person: (distance, min(network.colleagues(person) & frontier))
            for person in next_frontier
        }
        frontier = next_frontier


def test_components_match_brute_force(odd, network, large):
    expected = []
    for person in network.titles_of:
        members = search(network, person)
        titles = set().union(*(network.titles_of[member] for member in members))
        expected.append((person, min(members), len(members), len(titles)))
    assert len({row[1] for row in expected}) >= 3
    assert bag(people_components(odd.credits)) == bag(expected)


def test_connected_components_handle_long_chains_and_high_degree_stars(spark):
    chain = [(node, node + 1) for node in range(2000)]
    star = [(-1, -leaf) for leaf in range(2, 2000)]
    components = defaultdict(set)
    for node, label in find_connected_components(
        create_df(spark, "a int, b int", [*chain, *star, (5000, 5001)])
    ).collect():
        components[label].add(node)
    assert sorted(components.values(), key=min) == [
        set(range(-1999, 0)),
        set(range(2001)),
        {5000, 5001},
    ]


@pytest.mark.parametrize(
    "source", [None, "nm900000000"], ids=["busiest person", "end of a chain"]
)
def test_distances_match_brute_force(odd, network, large, source):
    reachable = search(
        network, source or min(network.titles_of, key=network.busiest_first)
    )
    expected = [
        (person, *reachable.get(person, (None, None))) for person in network.titles_of
    ]
    assert bag(distances(odd.credits, source)) == bag(expected)


def test_bfs_traverses_chain_attached_to_clique(spark):
    clique = [("tt0", f"nm0{number:02d}") for number in range(20)]
    chain = [
        (f"tt{step + 1}", f"nm{step + offset}00")
        for step in range(6)
        for offset in (0, 1)
    ]
    credits = create_df(spark, "tconst string, nconst string", clique + chain)
    expected = [
        (person, *path)
        for person, path in search(ReferenceNetwork(credits), "nm019").items()
    ]
    assert bag(distances(credits, "nm019")) == bag(expected)


def test_small_frontier_prunes_edge_scan_to_one_bucket(spark, odd, network, tmp_path):
    index = EdgeIndex.of(CreditNetwork.of(odd.credits), PERSON, buckets=16)
    person = min(network.titles_of)
    edges = index.edges_of(
        index.store(create_df(spark, "nconst string", [(person,)]), str(tmp_path))
    )
    assert {row.tconst for row in edges.collect()} == network.titles_of[person]
    assert re.search(r"PartitionFilters: .*\(bucket#\w+ = \d+\)", get_query_plan(edges))


def test_large_graphs_use_spillable_joins(odd, large):
    assert "HashJoin" not in get_query_plan(influence_scores(odd.credits, 2))


@pytest.mark.parametrize("iterations", [3, 10])
def test_influence_scores_match_reference_pagerank(odd, network, large, iterations):
    adjacency = {
        ("person", p): [("title", t) for t in titles]
        for p, titles in network.titles_of.items()
    }
    adjacency |= {
        ("title", t): [("person", p) for p in people]
        for t, people in network.people_of.items()
    }
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        contributions = {
            node: score / len(adjacency[node]) for node, score in scores.items()
        }
        scores = {
            node: 0.15 + 0.85 * sum(map(contributions.get, neighbours))
            for node, neighbours in adjacency.items()
        }

    actual = influence_scores(odd.credits, iterations).collect()
    assert bag(row[:2] for row in actual) == bag(
        (person, len(titles)) for person, titles in network.titles_of.items()
    )
    assert [row.score for row in actual] == pytest.approx(
        [scores["person", row.nconst] for row in actual], rel=1e-12
    )


def test_detects_communities_despite_shared_hub_node(spark):
    rng = Random(4)
    expected_communities = [
        [f"nm{community:02d}{member:02d}" for member in range(10)]
        for community in range(12)
    ]
    credits = [
        (f"tt{people[0]}{title}", person)
        for people in expected_communities
        for title in range(25)
        for person in [
            *rng.sample(people, 5),
            rng.choice(rng.choice(expected_communities)),
            "nm9999",
        ]
    ]
    actual = people_communities(
        create_df(spark, "tconst string, nconst string", [*credits, ("tt1", None)])
    ).collect()
    members = defaultdict(list)
    for row in sorted(actual):
        members[row.community_id].append(row.nconst)
    assert (
        sorted(
            [person for person in people if person != "nm9999"]
            for people in members.values()
        )
        == expected_communities
    )
    assert all(
        row.people == len(members[row.community_id]) and row.titles_inside <= row.titles
        for row in actual
    )
    assert all(community_id == people[0] for community_id, people in members.items())


def test_community_detection_stops_when_modularity_gain_is_below_threshold(
    odd, monkeypatch
):
    modularity_scores = iter([0.1, 0.2, 0.3, 0.4, 0.405, 0.9])
    monkeypatch.setattr(communities, "_modularity", lambda _: next(modularity_scores))
    people_communities(odd.credits, min_gain=0.01)
    assert list(modularity_scores) == [0.9]


def test_extra_iteration_shuffles_label_votes_but_not_edges(spark, large, monkeypatch):
    edge_count = 20_000
    credits = spark.range(edge_count).selectExpr(
        "string(id div 20) tconst", "concat(id div 400, '-', id % 20) nconst"
    )

    def count_shuffle_records(*modularities: float) -> int:
        modularity_scores = iter(modularities)
        monkeypatch.setattr(
            communities, "_modularity", lambda _: next(modularity_scores)
        )
        return count_rows_shuffled(spark, lambda: people_communities(credits))

    assert (
        count_shuffle_records(0.1, 0.2, 0.2) - count_shuffle_records(0.1, 0.1)
        < 3 * edge_count
    )


def test_sample_communities_have_high_modularity(sample):
    community_by_person = {
        row.nconst: row.community_id
        for row in people_communities(sample.credits).collect()
    }
    internal_weight, credit_counts = 0, Counter()
    for people in ReferenceNetwork(sample.credits).people_of.values():
        if len(people) > 1:
            member_counts = Counter(community_by_person[person] for person in people)
            internal_weight += sum(
                size * (size - 1) for size in member_counts.values()
            ) / (len(people) - 1)
            credit_counts += member_counts
    null_model_fraction = sum(
        (size / credit_counts.total()) ** 2 for size in credit_counts.values()
    )
    assert internal_weight / credit_counts.total() - null_model_fraction > 0.65


@pytest.mark.parametrize(
    "analysis", [people_components, distances, influence_scores, people_communities]
)
def test_empty_credits_produce_empty_result(empty, analysis):
    assert analysis(empty.credits).collect() == []
