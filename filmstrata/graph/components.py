"""Connected components of people linked by shared titles, using randomised contraction (Bögeholz et al. 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.graph.network import PERSON, TITLE, relabel
from filmstrata.operators.joins import distinct_with_totals, lookup_join
from filmstrata.workspace import ScratchTable, materialize


def _deduplicate_edges(edges: DataFrame) -> ScratchTable:
    canonical_edges = edges.where(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return ScratchTable(canonical_edges.toDF("a", "b").distinct(), "links")


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at the highest-priority node among itself and its neighbours, then apply one pointer jump.

    Priority is floor(log2(degree)), with ties broken by a seeded hash.
    """
    directed_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    priority = F.struct(
        F.floor(F.log2(F.count("*"))), F.xxhash64(F.lit(seed), "node"), "node"
    )
    node_priorities = directed_edges.groupBy("node").agg(priority.alias("standing"))
    candidates = node_priorities.union(
        lookup_join(directed_edges, node_priorities, "node").select("other", "standing")
    )
    parents = ScratchTable(
        candidates.groupBy("node").agg(F.max("standing")["node"].alias("label")),
        "picks",
    )
    representatives = materialize(
        relabel(parents.rows, "label", parents.rows), "leaders"
    )
    parents.discard()
    return representatives


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for each node with an edge (a, b) to another node. Connected nodes share a label.

    Each round contracts every node into a nearby representative. Hubs let a credit graph converge in about four
    rounds, and random tie-breaking shrinks even a long path by more than half per round.
    """
    round_labels = []
    remaining = _deduplicate_edges(edges)
    while remaining.count:
        representatives = _select_representatives(
            remaining.rows, seed=len(round_labels)
        )
        round_labels.append(representatives)
        partly_relabelled = relabel(remaining.rows, "a", representatives)
        contracted = _deduplicate_edges(
            relabel(partly_relabelled, "b", representatives, skew=remaining.rows)
        )
        remaining.discard()
        remaining = contracted
    labels = (
        round_labels.pop() if round_labels else remaining.rows.toDF("node", "label")
    )
    for previous_labels in reversed(round_labels):
        labels = materialize(relabel(previous_labels, "label", labels), "labels")
    return labels


def people_components(credits: DataFrame) -> DataFrame:
    """Return each person's component, identified by its smallest person id, with its person and title counts."""
    # Linking a title's people to one anchor person connects them all with a single edge each.
    anchor_edges = distinct_with_totals(
        credits.select(TITLE, PERSON).dropna(), TITLE, anchor=F.min(PERSON)
    )
    anchor_edges = materialize(anchor_edges.select(PERSON, "anchor"), "anchored")
    labels = find_connected_components(anchor_edges.toDF("a", "b"))

    people = anchor_edges.groupBy(PERSON).agg(
        F.count_if(F.col(PERSON) == F.col("anchor")).alias("anchored")
    )
    members = materialize(
        relabel(people.withColumn("label", F.col(PERSON)), "label", labels), "members"
    )
    components = members.groupBy("label").agg(
        F.min(PERSON).alias("component_id"),
        F.count("*").alias("people"),
        F.sum("anchored").alias("titles"),
    )
    return lookup_join(members.drop("anchored"), components, "label").drop("label")
