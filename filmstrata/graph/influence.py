"""PageRank centrality of people in the credit graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.graph.network import PERSON, TITLE, CreditNetwork, other_side
from filmstrata.workspace import materialize

_ITERATIONS_PER_JOB = 5


def influence_scores(
    credits: DataFrame | CreditNetwork, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each person's title count and PageRank score after ``iterations`` steps from an initial score of 1.

    The graph is bipartite, so the final person scores depend only on the previous step's title scores, which
    depend on the person scores before that, and so on. Each step therefore computes only one side.
    """
    network = CreditNetwork.of(credits)
    side = PERSON if iterations % 2 == 0 else TITLE
    scores = network.edges.groupBy(side).agg(
        F.count("*").alias("degree"), F.lit(1.0).alias("score")
    )
    for step in range(iterations):
        if step and step % _ITERATIONS_PER_JOB == 0:
            scores = materialize(scores, "scores")
        contributions = network.send(
            scores.select(side, (F.col("score") / F.col("degree")).alias("share")), side
        )
        side = other_side(side)
        scores = contributions.groupBy(side).agg(
            F.count("*").alias("degree"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )
    return scores.withColumnRenamed("degree", "titles")
