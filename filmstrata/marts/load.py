"""Build the marts and write them as tables.

Nearly every mart starts by deduplicating the title and person tables and joining them on their ID.
This job performs that shuffle once by writing those tables with the same bucket count, so Spark can
group and join them without reshuffling.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from filmstrata.layers.silver import with_raw_rating_text
from filmstrata.marts import chart, genres, people, regions, series, titles
from filmstrata.operators.sizing import estimate_bucket_count, estimate_task_count
from filmstrata.plans.journal import Journal, run_steps
from filmstrata.session import get_shuffle_partitions
from filmstrata.sinks.tables import Layer, TableReader
from filmstrata.sources.feeds import (
    NAME_BASICS,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_EPISODE,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
    Feed,
)

# Maps each mart name to its builder function and silver input tables.
MARTS = {
    "title_ratings": (titles.title_ratings, [TITLE_BASICS, TITLE_RATINGS]),
    "year_trend": (titles.year_trend, [TITLE_BASICS, TITLE_RATINGS]),
    "weighted_rating_chart": (
        chart.weighted_rating_chart,
        [TITLE_BASICS, TITLE_RATINGS],
    ),
    "title_cast": (titles.title_cast, [TITLE_BASICS, TITLE_PRINCIPALS, NAME_BASICS]),
    "title_profiles": (
        titles.title_profiles,
        [TITLE_BASICS, TITLE_PRINCIPALS, NAME_BASICS, TITLE_AKAS, TITLE_CREW],
    ),
    "genre_summary": (genres.genre_summary, [TITLE_BASICS, TITLE_RATINGS]),
    "top_titles_by_genre": (genres.top_titles_by_genre, [TITLE_BASICS, TITLE_RATINGS]),
    "type_decade_genre_cube": (
        genres.type_decade_genre_cube,
        [TITLE_BASICS, TITLE_RATINGS],
    ),
    "genre_pairs": (genres.genre_pairs, [TITLE_BASICS]),
    "localized_titles": (regions.localized_titles, [TITLE_AKAS, TITLE_BASICS]),
    "region_coverage": (regions.region_coverage, [TITLE_AKAS, TITLE_BASICS]),
    "episode_guide": (
        series.episode_guide,
        [TITLE_EPISODE, TITLE_BASICS, TITLE_RATINGS],
    ),
    "season_summary": (series.season_summary, [TITLE_EPISODE, TITLE_RATINGS]),
    "series_trends": (series.series_trends, [TITLE_EPISODE, TITLE_RATINGS]),
    "profession_summary": (people.profession_summary, [NAME_BASICS]),
    "profession_genre_matrix": (
        people.profession_genre_matrix,
        [TITLE_BASICS, TITLE_RATINGS, NAME_BASICS],
    ),
    "top_people_by_profession": (
        people.top_people_by_profession,
        [NAME_BASICS, TITLE_RATINGS],
    ),
    "person_careers": (
        people.person_careers,
        [TITLE_PRINCIPALS, TITLE_BASICS, NAME_BASICS],
    ),
    "crew_track_record": (
        people.crew_track_record,
        [TITLE_CREW, TITLE_BASICS, TITLE_RATINGS],
    ),
    "frequent_collaborators": (
        people.frequent_collaborators,
        [TITLE_PRINCIPALS, TITLE_BASICS],
    ),
}

# Credits and alternate titles are excluded: a single title can have enough rows to severely skew its bucket.
_UNIQUE_ID_FEEDS = (TITLE_BASICS, TITLE_RATINGS, TITLE_EPISODE, TITLE_CREW, NAME_BASICS)


def bucketed_name(feed: Feed) -> str:
    return f"{feed.table}_by_id"


def _choose_bucket_count(df: DataFrame) -> int:
    """Choose a bucket count that balances spilling against extra shuffles.

    A single task sorts all rows joined to a bucket, so large buckets spill. With more buckets than shuffle
    partitions, however, aggregated rows are shuffled again for the join.
    """
    return max(
        estimate_bucket_count(df),
        min(estimate_task_count(df), get_shuffle_partitions(df.sparkSession)),
    )


def load_marts(
    silver: TableReader,
    marts: Layer,
    names: Collection[str] = tuple(MARTS),
    *,
    delivered_ratings: DataFrame | None = None,
    journal: Journal | None = None,
) -> None:
    """Rebuild the selected marts from silver tables. The chart uses raw ratings from ``delivered_ratings`` if given."""
    if unknown := sorted(set(names) - set(MARTS)):
        raise ValueError(f"unknown marts {unknown}")
    bucketed_feeds = [
        feed
        for feed in _UNIQUE_ID_FEEDS
        if any(feed in MARTS[name][1] for name in names)
    ]
    num_buckets = max(
        (_choose_bucket_count(silver.read(feed.table)) for feed in bucketed_feeds),
        default=0,
    )

    def write_bucketed_feed(feed: Feed) -> None:
        df = silver.read(feed.table).select(*feed.columns)
        marts.write_bucketed(bucketed_name(feed), df, feed.id_column, num_buckets)

    def read_source(feed: Feed) -> DataFrame:
        return (
            marts.read(bucketed_name(feed))
            if feed in bucketed_feeds
            else silver.read(feed.table)
        )

    def build_mart(name: str) -> None:
        builder, feeds = MARTS[name]
        sources = {feed.table: read_source(feed) for feed in feeds}
        if builder is chart.weighted_rating_chart and delivered_ratings is not None:
            sources[TITLE_RATINGS.table] = with_raw_rating_text(
                sources[TITLE_RATINGS.table], delivered_ratings
            )
        marts.write(name, builder(*sources.values()))

    run_steps(
        marts.spark,
        {
            f"marts.{bucketed_name(feed)}": partial(write_bucketed_feed, feed)
            for feed in bucketed_feeds
        },
        journal,
    )
    run_steps(
        marts.spark,
        {f"marts.{name}": partial(build_mart, name) for name in names},
        journal,
    )
