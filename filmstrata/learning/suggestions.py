"""Recommend collaborators for directors: the most credited people in their community who share no title with them.

Communities are detected from past credits. People are ranked by title count, both within their community
and globally. Candidates come from the community ranking first, with the global ranking as a fallback.

Each ranking is split into pages of 64 people, and a title's credits are encoded as one 64-bit bitmap per page.
A bitwise OR over a director's titles gives all their past collaborators on that page, which avoids
generating every pair of people on a title.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.bits import WORD_SIZE, bit_mask, has_bit
from filmstrata.graph.communities import MIN_GAIN, detect_communities
from filmstrata.graph.network import PERSON, TITLE
from filmstrata.graph.numbered import FEED_ID, NumberedNetwork
from filmstrata.operators.joins import lookup_join, prefilter_by_keys
from filmstrata.operators.ranking import (
    number_rows,
    add_group_row_numbers,
    top_per_group,
)
from filmstrata.operators.stacking import union_by_name
from filmstrata.workspace import ScratchTable, materialize

_SEARCH_GROWTH_FACTOR = 32

# Label of the global ranking. Community labels are numeric person ids, which start at 1.
_GLOBAL_LIST_ID = 0


def _page_index(place: str) -> Column:
    return F.floor(F.col(place) / WORD_SIZE)


def _rank_candidates(
    network: NumberedNetwork, min_gain: float
) -> tuple[DataFrame, DataFrame]:
    """Return the community and global rankings, with each person's zero-based rank in ``place``."""
    order_by = ["busiest_first", FEED_ID]
    columns = [PERSON, FEED_ID, "label", "place"]
    people = detect_communities(network, min_gain).select(
        PERSON, FEED_ID, "label", (-F.col("degree")).alias(order_by[0])
    )
    community_ranking = add_group_row_numbers(
        people, ["label"], order_by, "place"
    ).withColumn("place", F.col("place") - 1)
    global_ranking = number_rows(
        people.withColumn("label", F.lit(_GLOBAL_LIST_ID).cast("long")),
        order_by,
        "place",
        first=0,
    )
    return materialize(
        community_ranking.select(*columns), "listed"
    ), global_ranking.select(*columns)


def _strangers(
    network: NumberedNetwork, listed: DataFrame, searches: DataFrame, pages: range
) -> DataFrame:
    """Return the ranks (``places``) of non-collaborators for each search, up to ``needed`` on each of the ``pages``."""
    page_entries = listed.where(
        _page_index("place").between(pages[0], pages[-1])
    ).select(PERSON, "label", "place")
    title_bitmaps = (
        network.send(prefilter_by_keys(page_entries, searches, "label"), PERSON)
        .groupBy(TITLE, "label", _page_index("place").alias("page"))
        .agg(F.bit_or(bit_mask(F.col("place"))).alias("met"))
    )
    director_titles = network.send(searches.select(PERSON, "label"), PERSON)
    collaborator_bitmaps = (
        lookup_join(
            director_titles, title_bitmaps, [TITLE, "label"], skew=network.hot[TITLE]
        )
        .groupBy(PERSON, "page")
        .agg(F.bit_or("met").alias("met"))
    )
    page_start = F.col("page") * WORD_SIZE
    scan_length = F.least(F.bit_count("met") + F.col("needed"), F.lit(WORD_SIZE))
    ranks = F.sequence(page_start, F.least(page_start + scan_length - 1, "last_place"))
    candidate_ranks = F.filter(ranks, lambda place: ~has_bit(F.col("met"), place))
    return (
        searches.withColumn(
            "last_page", F.least(_page_index("last_place"), F.lit(pages[-1]))
        )
        .withColumn("page", F.explode(F.sequence(F.lit(pages[0]), "last_page")))
        .join(collaborator_bitmaps, [PERSON, "page"], "left")
        .fillna(0, "met")
        .where(F.bit_count("met") < WORD_SIZE)
        .select(
            FEED_ID,
            "label",
            F.slice(candidate_ranks, 1, F.col("needed")).alias("places"),
        )
    )


def _count_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy(FEED_ID).agg(F.sum(F.array_size("places")).alias("count"))


def _find_candidates(
    network: NumberedNetwork, listed: DataFrame, directors: DataFrame, target_count: int
) -> DataFrame:
    """Return the ranks (``places``) of at least each director's top ``target_count`` candidates, or all if fewer."""
    max_ranks = listed.groupBy("label").agg(F.max("place").alias("last_place"))
    searches = lookup_join(
        listed.join(directors, FEED_ID, "semi").drop("place"),
        max_ranks,
        "label",
        skew=listed,
    )
    searches = searches.withColumn("needed", F.lit(target_count))
    results = [
        listed.select(FEED_ID, "label", F.array("place").alias("places")).where(
            F.lit(False)
        )
    ]
    pages = range(1)
    while True:
        pending = ScratchTable(
            searches.where(
                (F.col("needed") > 0) & (_page_index("last_place") >= pages[0])
            ),
            "searches",
        )
        if not pending.count:
            return union_by_name(results)
        results.append(
            materialize(_strangers(network, listed, pending.rows, pages), "strangers")
        )
        remaining = (F.col("needed") - F.zeroifnull("count")).cast("int")
        searches = (
            pending.rows.join(_count_candidates(results[-1]), FEED_ID, "left")
            .withColumn("needed", remaining)
            .drop("count")
        )
        pages = range(pages.stop, pages.stop * _SEARCH_GROWTH_FACTOR)


def suggest_collaborators(
    credits: DataFrame, per_director: int = 10, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Return the top ``per_director`` people who share no title with each director, ranked best first.

    The search scans exponentially growing page ranges, so even a highly connected director gets fewer
    suggestions only when no candidates remain. ``min_gain`` is passed to
    ``detect_communities``.
    """
    network = NumberedNetwork.of(credits)
    community_ranking, global_ranking = _rank_candidates(network, min_gain)
    directors = credits.where(F.col("category") == "director").select(
        F.col(PERSON).alias(FEED_ID)
    )
    directors = materialize(directors.distinct(), "directors")
    community_candidates = _find_candidates(
        network, community_ranking, directors, per_director
    )
    fallback_directors = directors.join(
        _count_candidates(community_candidates).where(F.col("count") >= per_director),
        FEED_ID,
        "anti",
    )
    global_candidates = _find_candidates(
        network, global_ranking, fallback_directors, per_director
    )

    candidate_ranks = community_candidates.union(global_candidates).select(
        F.col(FEED_ID).alias(PERSON), "label", F.explode("places").alias("place")
    )
    person_lookup = community_ranking.union(global_ranking).select(
        "label", "place", F.col(FEED_ID).alias("suggested_nconst")
    )
    is_global = F.col("label") == _GLOBAL_LIST_ID
    suggestions = (
        lookup_join(candidate_ranks, person_lookup, ["label", "place"])
        .repartition(PERSON)
        .groupBy(PERSON, "suggested_nconst")
        .agg(
            F.min(F.when(~is_global, F.col("place"))).alias("near"),
            F.min(F.when(is_global, F.col("place"))).alias("far"),
        )
    )
    top_suggestions = top_per_group(
        suggestions, [PERSON], [F.asc_nulls_last("near"), "far"], per_director
    )
    return top_suggestions.select(PERSON, "rnk", "suggested_nconst")
