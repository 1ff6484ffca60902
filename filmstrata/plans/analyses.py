"""Build the network analysis, estimate and model tables from the silver layer."""

from collections.abc import Collection
from functools import partial

from filmstrata.graph.communities import people_communities
from filmstrata.graph.components import people_components
from filmstrata.graph.distance import distances
from filmstrata.graph.influence import influence_scores
from filmstrata.graph.network import CreditNetwork
from filmstrata.graph.similarity import similar_titles
from filmstrata.learning.missing_genres import predict_genres
from filmstrata.learning.segments import people_segments
from filmstrata.learning.suggestions import suggest_collaborators
from filmstrata.learning.title_rating import predict_ratings
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.sinks.tables import Layer, TableReader
from filmstrata.sketches.distinct import people_sketches
from filmstrata.sketches.distributions import frequent_people, vote_quantiles
from filmstrata.sources.feeds import TITLE_BASICS, TITLE_PRINCIPALS, TITLE_RATINGS
from filmstrata.workspace import scratch_scope

# Analyses that take the credit network, which is materialized once and shared.
_NETWORK_ANALYSES = {
    "distances": distances,
    "influence_scores": influence_scores,
    "people_communities": people_communities,
}
# The remaining analyses, each with its silver input tables.
_TABLE_ANALYSES = {
    "people_components": (people_components, [TITLE_PRINCIPALS]),
    "similar_movies": (similar_titles, [TITLE_PRINCIPALS, TITLE_BASICS]),
    "people_sketches": (people_sketches, [TITLE_PRINCIPALS, TITLE_BASICS]),
    "vote_quantiles": (vote_quantiles, [TITLE_BASICS, TITLE_RATINGS]),
    "frequent_people": (frequent_people, [TITLE_PRINCIPALS]),
    "predicted_ratings": (predict_ratings, [TITLE_BASICS, TITLE_RATINGS]),
    "predicted_genres": (predict_genres, [TITLE_BASICS, TITLE_PRINCIPALS]),
    "people_segments": (people_segments, [TITLE_PRINCIPALS, TITLE_BASICS]),
    "collaborator_suggestions": (suggest_collaborators, [TITLE_PRINCIPALS]),
}
ANALYSES = (*_NETWORK_ANALYSES, *_TABLE_ANALYSES)


def load_analyses(
    silver: TableReader,
    analyses: Layer,
    names: Collection[str] = ANALYSES,
    *,
    journal: Journal | None = None,
) -> None:
    """Run the selected analyses and overwrite their tables."""
    if unknown := sorted(set(names) - set(ANALYSES)):
        raise ValueError(f"unknown analyses {unknown}")

    def build_table(name: str, network: CreditNetwork | None) -> None:
        if name in _NETWORK_ANALYSES:
            df = _NETWORK_ANALYSES[name](network)
        else:
            analysis, feeds = _TABLE_ANALYSES[name]
            df = analysis(*(silver.read(feed.table) for feed in feeds))
        analyses.write(name, df)

    with scratch_scope():
        network = (
            CreditNetwork.of(silver.read(TITLE_PRINCIPALS.table))
            if _NETWORK_ANALYSES.keys() & names
            else None
        )
        run_steps(
            analyses.spark,
            {f"analyses.{name}": partial(build_table, name, network) for name in names},
            journal,
        )
