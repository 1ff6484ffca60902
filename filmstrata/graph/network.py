"""The bipartite credit graph, stored as edges between people and titles.

Messages pass from people to titles and back, which avoids a self-join of each title's people.
A step costs the same for one title with a million credits as for a million titles with one credit each.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.operators.joins import SALT_COLUMN, HotKeys, lookup_join
from filmstrata.workspace import materialize

PERSON, TITLE = "nconst", "tconst"


@dataclass(frozen=True)
class CreditNetwork:
    """Distinct (title, person) edges, materialized once, and the hot keys on each side."""

    edges: DataFrame
    hot: dict[str, HotKeys]

    @classmethod
    def of(cls, credits: "DataFrame | CreditNetwork") -> "CreditNetwork":
        """Build a network from ``credits``. An existing network is returned as is, so analyses can share one."""
        if isinstance(credits, CreditNetwork):
            return credits
        # Explicit null filters give every step the same edge scan plan, which Spark can reuse.
        is_valid_edge = F.col(TITLE).isNotNull() & F.col(PERSON).isNotNull()
        edges, sides = credits.select(TITLE, PERSON).where(is_valid_edge), (
            PERSON,
            TITLE,
        )
        hot_keys = dict(
            zip(
                sides,
                run_concurrently(
                    edges.sparkSession,
                    [partial(HotKeys.find, edges, side) for side in sides],
                ),
            )
        )
        if not hot_keys[TITLE].pieces:
            # Co-locating a title's edges in one file lets partial aggregation by title reduce the shuffle size.
            edges = edges.repartition(TITLE)
        return cls(
            materialize(edges.distinct(), "edges").where(is_valid_edge), hot_keys
        )

    def send(self, messages: DataFrame, side: str) -> DataFrame:
        """Join each edge to the ``messages`` of its node on ``side``.

        The edges are salted the same way in every step, so within one job Spark shuffles them once
        per side and shuffles only the messages after that.
        """
        hot_keys = self.hot[side]
        return (
            hot_keys.scatter(self.edges)
            .join(hot_keys.replicate(messages), [side, SALT_COLUMN])
            .drop(SALT_COLUMN)
        )


def other_side(side: str) -> str:
    return TITLE if side == PERSON else PERSON


def relabel(
    df: DataFrame, column: str, mapping: DataFrame, *, skew: DataFrame | None = None
) -> DataFrame:
    """Replace values in ``column`` using the (old, new) pairs in ``mapping``, leaving unmatched values unchanged."""
    joined = lookup_join(df, mapping.toDF(column, "_label"), column, "left", skew=skew)
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
