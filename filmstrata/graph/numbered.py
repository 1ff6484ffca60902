"""A compact representation of the credit graph for iterative algorithms.

People and titles get integer ids, and each side's adjacency lists are stored in a bucketed table. A step
therefore shuffles only its messages, never the edges, and compares integers instead of strings.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.graph.network import PERSON, TITLE, CreditNetwork, other_side
from filmstrata.operators.joins import SALT_COLUMN, HotKeys
from filmstrata.operators.ranking import number_rows
from filmstrata.operators.sizing import estimate_task_count
from filmstrata.sinks.tables import Layer
from filmstrata.workspace import materialize

FEED_ID = "feed_id"

_MAX_LIST_BITS = 12


def _map_hot_keys_to_node_ids(
    hot_keys: HotKeys, nodes: DataFrame, side: str
) -> HotKeys:
    hot_nodes = nodes.select(
        side, hot_keys.renamed(FEED_ID).piece_count.alias("pieces")
    ).where("pieces > 1")
    salt_counts = (
        {(node_id,): count for node_id, count in hot_nodes.collect()}
        if hot_keys.pieces
        else {}
    )
    return HotKeys(nodes.select(side).schema, salt_counts)


def _write_adjacency_lists(
    layer: Layer, edges: DataFrame, side: str, hot_keys: HotKeys, num_buckets: int
) -> DataFrame:
    """Write and return a bucketed table of neighbours per (node, salt), splitting long lists across rows."""
    adjacency = (
        hot_keys.gather(edges, other_side(side), num_buckets)
        .sortWithinPartitions(side)
        .withColumn(
            "part", F.shiftright(F.monotonically_increasing_id(), _MAX_LIST_BITS)
        )
        .groupBy(side, SALT_COLUMN, "part")
        .agg(F.collect_list(other_side(side)).alias("neighbours"))
        .drop("part")
    )
    adjacency.write.bucketBy(num_buckets, *hot_keys.piece_key).sortBy(
        *hot_keys.piece_key
    ).saveAsTable(layer.sql_name(side), "parquet")
    return layer.spark.table(layer.sql_name(side))


@dataclass(frozen=True)
class NumberedNetwork:
    """A credit graph with integer node ids. ``people`` holds each person's ``feed_id`` and ``degree``.

    People are numbered from 1 in the hash order of their feed id, which is unbiased and deterministic.
    """

    people: DataFrame
    lists: dict[str, DataFrame]
    hot: dict[str, HotKeys]
    buckets: int

    @classmethod
    def of(cls, credits: DataFrame | CreditNetwork) -> "NumberedNetwork":
        network = CreditNetwork.of(credits)
        edges = network.edges
        spark = network.edges.sparkSession
        people = edges.groupBy(F.col(PERSON).alias(FEED_ID)).agg(
            F.count("*").alias("degree")
        )
        titles = edges.select(F.col(TITLE).alias(FEED_ID)).distinct()
        people, titles = run_concurrently(
            spark,
            [
                partial(
                    number_rows,
                    people.withColumn("hash", F.xxhash64(FEED_ID)),
                    ["hash", FEED_ID],
                    PERSON,
                ),
                partial(
                    materialize,
                    titles.withColumn(TITLE, F.monotonically_increasing_id()),
                    "titles",
                ),
            ],
        )
        hot_keys = {
            side: _map_hot_keys_to_node_ids(network.hot[side], nodes, side)
            for side, nodes in [(PERSON, people), (TITLE, titles)]
        }
        layer = Layer.scratch(spark, "network")
        num_buckets = estimate_task_count(edges)
        layer.create_database()

        hot_people = network.hot[PERSON].renamed(FEED_ID)
        edges = (
            network.send(titles.toDF(TITLE, "number"), TITLE)
            .select(PERSON, "number")
            .toDF(FEED_ID, TITLE)
        )
        edges = hot_people.scatter(edges).join(
            hot_people.replicate(people.select(FEED_ID, PERSON)), [FEED_ID, SALT_COLUMN]
        )
        person_adjacency = _write_adjacency_lists(
            layer, edges.select(PERSON, TITLE), PERSON, hot_keys[PERSON], num_buckets
        )
        edges = person_adjacency.select(PERSON, F.explode("neighbours").alias(TITLE))
        title_adjacency = _write_adjacency_lists(
            layer, edges, TITLE, hot_keys[TITLE], num_buckets
        )
        return cls(
            people.drop("hash"),
            {PERSON: person_adjacency, TITLE: title_adjacency},
            hot_keys,
            num_buckets,
        )

    def send(self, messages: DataFrame, side: str) -> DataFrame:
        """Join each edge to the ``messages`` of its node on ``side``."""
        hot_keys = self.hot[side]
        joined = self.lists[side].join(hot_keys.replicate(messages), hot_keys.piece_key)
        return joined.select(
            *messages.columns, F.explode("neighbours").alias(other_side(side))
        )
