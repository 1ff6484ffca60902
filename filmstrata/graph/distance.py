"""Degrees of separation, computed with breadth-first search."""

from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from filmstrata.concurrency import run_concurrently
from filmstrata.graph.network import PERSON, TITLE, CreditNetwork
from filmstrata.operators.joins import HotKeys, lookup_join
from filmstrata.operators.sizing import estimate_bucket_count
from filmstrata.sinks.tables import cluster_by_columns
from filmstrata.workspace import ScratchFolder, materialize, scratch_scope


@dataclass(frozen=True)
class _Nodes:
    """Materialized nodes from one side of the graph, and the buckets that contain their edges."""

    rows: DataFrame
    buckets: list[int]


@dataclass(frozen=True)
class EdgeIndex:
    """Edges partitioned by a hash bucket of one side, so that small lookups benefit from partition pruning."""

    edges: DataFrame
    side: str
    bucket: Column
    hot: HotKeys

    @classmethod
    def of(cls, network: CreditNetwork, side: str, buckets: int) -> "EdgeIndex":
        spark = network.edges.sparkSession
        bucket = F.pmod(F.xxhash64(side), F.lit(buckets))
        edges = network.edges.withColumn("bucket", bucket)
        path = ScratchFolder(spark, "edges").path
        cluster_by_columns(edges, ["bucket"]).write.partitionBy("bucket").mode(
            "append"
        ).parquet(path)
        return cls(
            spark.read.schema(edges.schema).parquet(path),
            side,
            bucket,
            network.hot[side],
        )

    def store(self, nodes: DataFrame, path: str) -> _Nodes:
        observation = Observation()
        nodes.observe(
            observation, F.collect_set(self.bucket).alias("buckets")
        ).write.mode("append").parquet(path)
        return _Nodes(
            nodes.sparkSession.read.schema(nodes.schema).parquet(path),
            observation.get["buckets"] or [],
        )

    def edges_of(self, nodes: _Nodes) -> DataFrame:
        candidate_edges = self.edges.where(F.col("bucket").isin(nodes.buckets))
        return lookup_join(candidate_edges, nodes.rows, self.side, skew=self.hot)


def distances(
    credits: DataFrame | CreditNetwork, source: str | None = None
) -> DataFrame:
    """Return each person's shortest-path distance from ``source`` and the smallest predecessor id on such a path.

    The default source is the person with the most titles. Unreachable people get nulls.
    Each step scans only the frontier's buckets, so the small frontiers late in the search are cheap.
    """
    network = CreditNetwork.of(credits)
    spark = network.edges.sparkSession
    buckets = estimate_bucket_count(network.edges)
    index_jobs = [
        partial(EdgeIndex.of, network, side, buckets) for side in (PERSON, TITLE)
    ]
    degree_job = partial(materialize, network.edges.groupBy(PERSON).count(), "people")
    person_index, title_index, people = run_concurrently(
        spark, [*index_jobs, degree_job]
    )
    if source is None:
        source_node = people.orderBy(F.desc("count"), PERSON).limit(1)
    else:
        source_node = people.where(F.col(PERSON) == source)

    frontier_folder = ScratchFolder(spark, "rings")
    initial_frontier = source_node.select(
        PERSON, F.lit(None).cast("string").alias("via_nconst")
    )
    previous_frontier = frontier = person_index.store(
        initial_frontier, frontier_folder.child("distance=0")
    )
    for distance in count(1):
        if not frontier.buckets:
            break
        with scratch_scope():
            titles = (
                person_index.edges_of(frontier)
                .groupBy(TITLE)
                .agg(F.min(PERSON).alias("via_nconst"))
            )
            neighbours = title_index.edges_of(
                title_index.store(titles, ScratchFolder(spark, "titles").path)
            )
            # Any neighbour that was already visited must be in the current or previous frontier.
            visited = frontier.rows.union(previous_frontier.rows)
            next_frontier = (
                neighbours.groupBy(PERSON)
                .agg(F.min("via_nconst").alias("via_nconst"))
                .join(visited, PERSON, "anti")
            )
            previous_frontier, frontier = frontier, person_index.store(
                next_frontier, frontier_folder.child(f"distance={distance}")
            )

    reachable = spark.read.schema(
        initial_frontier.schema.toNullable().add("distance", "integer")
    ).parquet(frontier_folder.path)
    return people.join(reachable, PERSON, "left").select(
        PERSON, "distance", "via_nconst"
    )
