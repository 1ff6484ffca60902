"""Entry points that compute each mart from a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from filmstrata.marts import chart, genres, people, regions, series, titles
from filmstrata.marts.load import MARTS, load_marts
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from filmstrata.sources.feeds import TITLE_RATINGS


def mart_title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each title with its type, year, runtime, genres, rating and votes."""
    extracts = Extracts(spark, folder)
    return titles.title_ratings(extracts.titles, extracts.ratings)


def mart_genre_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title counts, votes and ratings by genre."""
    extracts = Extracts(spark, folder)
    return genres.genre_summary(extracts.titles, extracts.ratings)


def mart_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate title counts and votes by title type and year, with prior-year values and running totals."""
    extracts = Extracts(spark, folder)
    return titles.year_trend(extracts.titles, extracts.ratings)


def mart_top_titles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three highest-rated titles per genre among those with at least ten votes."""
    extracts = Extracts(spark, folder)
    return genres.top_titles_by_genre(extracts.titles, extracts.ratings)


def mart_weighted_rating_chart(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rated titles within each type by Bayesian average, which shrinks low-vote ratings toward the mean."""
    extracts = Extracts(spark, folder)
    return chart.weighted_rating_chart(
        extracts.titles, extracts.delivered(TITLE_RATINGS)
    )


def mart_type_decade_genre_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube over title type, decade and genre without double-counting titles."""
    extracts = Extracts(spark, folder)
    return genres.type_decade_genre_cube(extracts.titles, extracts.ratings)


def mart_genre_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return genres.genre_pairs(Extracts(spark, folder).titles)


def mart_localized_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the display name for each title and region."""
    extracts = Extracts(spark, folder)
    return regions.localized_titles(extracts.akas, extracts.titles)


def mart_region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of titles with a localized name, by region and title type."""
    extracts = Extracts(spark, folder)
    return regions.region_coverage(extracts.akas, extracts.titles)


def mart_episode_guide(spark: SparkSession, folder: str) -> DataFrame:
    """Return episodes with their series, names and ratings, in viewing order."""
    extracts = Extracts(spark, folder)
    return series.episode_guide(extracts.episodes, extracts.titles, extracts.ratings)


def mart_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each season's episode count, completeness, rating and highest-rated episode."""
    extracts = Extracts(spark, folder)
    return series.season_summary(extracts.episodes, extracts.ratings)


def mart_series_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the season-over-season rating trend for each series."""
    extracts = Extracts(spark, folder)
    return series.series_trends(extracts.episodes, extracts.ratings)


def mart_title_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Join titles to their credits and the credited people."""
    extracts = Extracts(spark, folder)
    return titles.title_cast(extracts.titles, extracts.credits, extracts.people)


def mart_title_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build one nested record per title for a detail page: directors, leading cast and regions."""
    extracts = Extracts(spark, folder)
    return titles.title_profiles(
        extracts.titles, extracts.credits, extracts.people, extracts.akas, extracts.crew
    )


def mart_profession_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count people and known-for titles per profession."""
    return people.profession_summary(Extracts(spark, folder).people)


def mart_profession_genre_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate people, titles and votes by profession and genre, avoiding the final fact table's fan-out."""
    extracts = Extracts(spark, folder)
    return people.profession_genre_matrix(
        extracts.titles, extracts.ratings, extracts.people
    )


def mart_top_people_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten people per profession by total votes on their known-for titles."""
    extracts = Extracts(spark, folder)
    return people.top_people_by_profession(extracts.people, extracts.ratings)


def mart_person_careers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each credited person's title count, main category, active years and longest consecutive-year streak."""
    extracts = Extracts(spark, folder)
    return people.person_careers(extracts.credits, extracts.titles, extracts.people)


def mart_crew_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the ratings of prior work by each title's directors and writers."""
    extracts = Extracts(spark, folder)
    return people.crew_track_record(extracts.crew, extracts.titles, extracts.ratings)


def mart_frequent_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of people credited together on at least three titles."""
    extracts = Extracts(spark, folder)
    return people.frequent_collaborators(extracts.credits, extracts.titles)
