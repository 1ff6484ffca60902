"""Graph analysis jobs that run on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.graph.communities import people_communities
from filmstrata.graph.components import people_components
from filmstrata.graph.distance import distances
from filmstrata.graph.influence import influence_scores
from filmstrata.graph.similarity import similar_titles
from filmstrata.sources.extracts import Extracts


def collaboration_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of people linked by shared titles."""
    return people_components(Extracts(spark, folder).credits)


def collaboration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the degrees of separation from the most-credited person to everyone else."""
    return distances(Extracts(spark, folder).credits)


def people_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each person's centrality in the graph of people and titles."""
    return influence_scores(Extracts(spark, folder).credits)


def collaboration_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of people who mostly work with each other."""
    return people_communities(Extracts(spark, folder).credits)


def similar_movies_by_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of movies that share at least half of their combined cast and crew, such as sequels."""
    extracts = Extracts(spark, folder)
    return similar_titles(extracts.credits, extracts.titles)
