"""Detect communities of people who mostly work with each other.

Label propagation (Raghavan et al. 2007) finds small communities. Between iterations, communities that share
more titles than expected by chance are merged, which increases modularity (Blondel et al. 2008).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.graph.network import PERSON, TITLE, CreditNetwork, other_side, relabel
from filmstrata.graph.numbered import FEED_ID, NumberedNetwork
from filmstrata.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from filmstrata.workspace import materialize

MIN_GAIN = 0.02

# Scale votes to integers so their sums do not depend on row order.
_VOTE_SCALE = 1_000_000

# In a large network even one edge exceeds the expected count, so a merge requires a surplus
# above this fraction of the smaller community's total degree.
_MIN_SURPLUS = 0.02


def _count_neighbour_labels(
    network: NumberedNetwork, labels: DataFrame, side: str, full_votes: int
) -> DataFrame:
    """Return the ``best`` neighbour label and all label ``counts`` per salt bucket of each node opposite ``side``.

    Only hot nodes have multiple salt buckets, and all of a node's votes for one label go to the same bucket.
    """
    vote_weight = (
        float(_VOTE_SCALE * full_votes) / F.greatest("degree", F.lit(full_votes))
    ).cast("long")
    target_side = other_side(side)
    votes = network.send(
        labels.select(side, "label", vote_weight.alias("vote")), side
    ).drop(side)
    return (
        network.hot[target_side]
        .gather(votes, "label", network.buckets)
        .groupBy(target_side, SALT_COLUMN, "label")
        .agg(F.sum("vote").alias("votes"), F.count("*").alias("agreeing"))
        .groupBy(target_side, SALT_COLUMN)
        .agg(
            F.max(F.struct("votes", "label", "agreeing")).alias("best"),
            F.sum("agreeing").alias("degree"),
            F.collect_list(F.struct(F.col("label").alias("other"), "agreeing")).alias(
                "counts"
            ),
        )
    )


def _select_best_labels(label_counts: DataFrame, side: str) -> DataFrame:
    best_labels = label_counts.groupBy(side).agg(
        F.max("best").alias("best"), F.sum("degree").alias("degree")
    )
    return best_labels.select(side, "best.label", "best.agreeing", "degree")


def _propagate_labels(
    network: NumberedNetwork, person_labels: DataFrame, full_votes: int
) -> DataFrame:
    """Propagate labels from people to titles, then count the title labels for each person.

    Alternating sides prevents the label oscillation that synchronous updates would cause.
    """
    return _count_neighbour_labels(
        network,
        _select_best_labels(
            _count_neighbour_labels(network, person_labels, PERSON, full_votes), TITLE
        ),
        TITLE,
        full_votes,
    )


def _assign_person_labels(
    label_counts: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return each person's best label, and each salt bucket's ``counts`` keyed by that label."""
    is_hot = hot.piece_count > 1
    unsalted = label_counts.where(~is_hot)
    salted = label_counts.where(is_hot)
    person_labels = unsalted.select(PERSON, "best.label", "best.agreeing", "degree")
    counts = unsalted.select("best.label", "counts")
    if not hot.pieces:
        return person_labels, counts
    hot_labels = materialize(_select_best_labels(salted, PERSON), "busiest")
    return person_labels.union(hot_labels), counts.union(
        salted.join(F.broadcast(hot_labels), PERSON).select("label", "counts")
    )


def _count_community_edges(counts: DataFrame) -> DataFrame:
    """Count the edges (credits) within each community and between each pair, with the smaller label first."""
    endpoints = F.least("label", "other").alias("label"), F.greatest(
        "label", "other"
    ).alias("other")
    return (
        counts.select("label", F.inline("counts"))
        .groupBy(*endpoints)
        .agg(F.sum("agreeing").alias("ties"))
    )


def _compute_community_degrees(community_edges: DataFrame) -> DataFrame:
    """Compute each community's total degree (``size``) and internal degree (``inside``)."""
    internal_edge_count = F.when(
        F.col("label") == F.col("other"), F.col("ties")
    ).otherwise(0)
    endpoints = community_edges.select(
        F.explode(F.array("label", "other")).alias("end"),
        "ties",
        internal_edge_count.alias("inside"),
    )
    return endpoints.groupBy(F.col("end").alias("label")).agg(
        F.sum("ties").alias("size"), F.sum("inside").alias("inside")
    )


def _modularity(community_degrees: DataFrame) -> float:
    """Return the fraction of edges within communities minus the fraction expected by chance."""
    internal_degree, total_degree, sum_of_squares = community_degrees.agg(
        F.sum("inside"), F.sum("size"), F.sum(F.pow("size", 2))
    ).first()
    return (
        internal_degree / total_degree - sum_of_squares / total_degree**2
        if total_degree
        else 0.0
    )


def _find_community_merges(
    community_edges: DataFrame, community_degrees: DataFrame
) -> DataFrame:
    """Map each community that should merge to the larger one where its edge count most exceeds the expected count."""
    external_edges = community_edges.where(F.col("label") != F.col("other"))
    community_degrees = community_degrees.select("label", "size")
    edges_with_degrees = lookup_join(
        lookup_join(external_edges, community_degrees, "label"),
        community_degrees.toDF("other", "other_size"),
        "other",
        skew=external_edges,
    )
    endpoints = F.struct("size", "label"), F.struct(
        F.col("other_size").alias("size"), F.col("other").alias("label")
    )
    expected_edge_count = (
        F.col("size")
        / community_degrees.agg(F.sum("size")).scalar()
        * F.col("larger.size")
    )
    return (
        edges_with_degrees.select(
            "ties",
            F.least(*endpoints).alias("smaller"),
            F.greatest(*endpoints).alias("larger"),
        )
        .select("ties", "smaller.*", "larger")
        .withColumn("surplus", F.col("ties") - expected_edge_count)
        .where(F.col("surplus") > _MIN_SURPLUS * F.col("size"))
        .groupBy("label")
        .agg(
            F.max(F.struct("surplus", F.col("larger.label").alias("other")))[
                "other"
            ].alias("other")
        )
    )


def detect_communities(
    network: NumberedNetwork, min_gain: float = MIN_GAIN, full_votes: int = 50
) -> DataFrame:
    """Return each person's ``feed_id``, ``label``, ``degree``, and count of titles with that label (``agreeing``).

    Iterate until modularity improves by no more than ``min_gain``, then return the highest-modularity labels.
    A node with more than ``full_votes`` edges splits that many votes across them; otherwise a single hub, such
    as a host who appears everywhere, would collapse the whole network into one community.
    """
    person_labels = network.people.select(
        PERSON, F.col(PERSON).alias("label"), "degree"
    )
    best_labels, best_modularity = None, -math.inf
    while True:
        updated_labels, counts = _assign_person_labels(
            materialize(_propagate_labels(network, person_labels, full_votes), "tally"),
            network.hot[PERSON],
        )
        community_edges = materialize(_count_community_edges(counts), "ties")
        community_degrees = materialize(
            _compute_community_degrees(community_edges), "sizes"
        )
        modularity = _modularity(community_degrees)
        if modularity <= best_modularity + min_gain:
            final_labels = (
                updated_labels if modularity > best_modularity else best_labels
            )
            return materialize(
                final_labels.join(network.people.drop("degree"), PERSON), "circles"
            )
        best_labels = updated_labels
        best_modularity = modularity
        merges = materialize(
            _find_community_merges(community_edges, community_degrees), "mergers"
        )
        # A merge target may itself have been merged into another community.
        person_labels = relabel(
            updated_labels,
            "label",
            materialize(relabel(merges, "other", merges), "moves"),
        )


def people_communities(
    credits: DataFrame | CreditNetwork, min_gain: float = MIN_GAIN, full_votes: int = 50
) -> DataFrame:
    """Return each person's community, identified by its smallest person id, and how many of their titles are in it."""
    members = detect_communities(
        NumberedNetwork.of(credits), min_gain, full_votes
    ).withColumn(PERSON, F.col(FEED_ID))
    communities = members.groupBy("label").agg(
        F.min(PERSON).alias("community_id"), F.count("*").alias("people")
    )
    return lookup_join(members, communities, "label").select(
        PERSON,
        "community_id",
        "people",
        F.col("degree").alias("titles"),
        F.col("agreeing").alias("titles_inside"),
    )
