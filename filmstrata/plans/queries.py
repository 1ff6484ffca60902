"""End-to-end pipeline runs on a folder of extracts, using a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from filmstrata.layers.bronze import attach_extracts
from filmstrata.layers.gold import load_gold
from filmstrata.layers.queries import load_scratch_silver
from filmstrata.layers.serving import resolve_fact_dimensions
from filmstrata.layers.silver import load_silver
from filmstrata.plans.catch_up import catch_up
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import NAME_BASICS, TITLE_BASICS, TITLE_RATINGS


def lakehouse_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Merge both update feeds into silver and gold, and return the final fact table with its dimensions resolved."""
    extracts = Extracts(spark, folder)
    gold = Layer.scratch(spark, "gold")
    silver = load_scratch_silver(
        spark, folder, [TITLE_BASICS, TITLE_RATINGS, NAME_BASICS]
    )
    load_gold(silver, gold, ["fact_final"])
    catch_up(silver, gold, extracts.rating_updates, extracts.title_updates)
    return resolve_fact_dimensions(gold)
