"""People marts: professions, careers, track records and collaborations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmstrata.functions.ratings import total_votes, weighted_rating
from filmstrata.functions.values import distinct_items
from filmstrata.marts.grain import (
    explode_crew_roles,
    explode_genres,
    explode_professions,
    get_rated_titles,
    titles_with_ratings,
)
from filmstrata.operators.dedup import deduplicate_by_id
from filmstrata.operators.joins import lookup_join
from filmstrata.operators.overlap import find_overlapping_sets
from filmstrata.operators.ranking import top_per_group
from filmstrata.workspace import materialize


def _explode_known_titles() -> Column:
    return F.explode(distinct_items("knownForTitles")).alias("tconst")


def profession_summary(people: DataFrame) -> DataFrame:
    """Count people, people with known-for titles, and distinct known-for titles per profession."""
    return (
        deduplicate_by_id(people, "nconst", "primaryProfession", "knownForTitles")
        .select(explode_professions(), "knownForTitles")
        .select(
            "profession",
            F.posexplode_outer(distinct_items("knownForTitles")).alias(
                "place", "tconst"
            ),
        )
        .groupBy("profession")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("people"),
            F.count_if(F.col("place") == 0).alias("people_with_titles"),
            F.count_distinct("tconst").alias("titles"),
        )
    )


def profession_genre_matrix(
    titles: DataFrame, ratings: DataFrame, people: DataFrame
) -> DataFrame:
    """Aggregate people, titles and votes by profession and genre, counting each title once per group."""
    person_titles = people.select(
        "nconst", "primaryProfession", _explode_known_titles()
    )
    group_keys = ["profession", "genre"]
    title_stats = (
        person_titles.select("tconst", explode_professions())
        .groupBy("tconst")
        .agg(F.collect_set("profession").alias("professions"))
        .join(titles_with_ratings(titles, ratings, "genres"), "tconst")
        .withColumn("profession", F.explode("professions"))
        .select("profession", explode_genres(), "averageRating", "numVotes")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("titles"),
            total_votes().alias("votes"),
            F.avg("averageRating").alias("mean_rating"),
        )
    )
    people_counts = (
        lookup_join(
            person_titles, deduplicate_by_id(titles, "tconst", "genres"), "tconst"
        )
        .select("nconst", "primaryProfession", explode_genres())
        .groupBy("nconst", "primaryProfession")
        .agg(F.collect_set("genre").alias("genres"))
        .select(explode_professions(), "genres")
        .select("profession", explode_genres())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("people"))
    )
    return people_counts.join(title_stats, group_keys)


def top_people_by_profession(
    people: DataFrame, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` people per profession by total votes on their known-for titles."""
    people = people.dropna(subset=["primaryProfession", "knownForTitles"])
    person_columns = ["nconst", "primaryName", "primaryProfession"]
    person_titles = deduplicate_by_id(people, *person_columns, "knownForTitles").select(
        *person_columns, _explode_known_titles()
    )
    person_stats = (
        lookup_join(
            person_titles,
            get_rated_titles(ratings),
            "tconst",
            skew=people.select(_explode_known_titles()),
        )
        .groupBy(*person_columns)
        .agg(
            F.count("*").alias("rated_titles"),
            total_votes().alias("votes"),
            weighted_rating().alias("weighted_rating"),
        )
    )
    output_columns = [
        "nconst",
        "primaryName",
        "rated_titles",
        "votes",
        "weighted_rating",
    ]
    top_people = top_per_group(
        person_stats.select(explode_professions(), *output_columns),
        ["profession"],
        [F.desc("votes"), "nconst"],
        k,
    )
    return top_people.select("profession", "rnk", *output_columns)


def _longest_year_streak(sorted_years: Column) -> Column:
    def make_state(
        last_year: Column, current_streak: Column, longest_streak: Column
    ) -> Column:
        return F.struct(last_year, current_streak, longest_streak).cast(
            "struct<last: bigint, run: bigint, longest: bigint>"
        )

    def update_state(acc: Column, year: Column) -> Column:
        current_streak = F.when(year == acc["last"] + 1, acc["run"] + 1).otherwise(1)
        return make_state(
            year, current_streak, F.greatest(current_streak, acc["longest"])
        )

    return F.aggregate(
        sorted_years, make_state(F.lit(None), F.lit(0), F.lit(0)), update_state
    )["longest"]


def person_careers(
    credits: DataFrame, titles: DataFrame, people: DataFrame
) -> DataFrame:
    """Return each credited person's title count, main category, active years and longest consecutive-year streak."""
    credits = credits.dropna(subset="nconst").select("tconst", "nconst", "category")
    category_stats = (
        lookup_join(
            credits, deduplicate_by_id(titles, "tconst", "startYear"), "tconst", "left"
        )
        .groupBy("tconst", "nconst", "startYear")
        .agg(F.collect_set("category").alias("categories"))
        .select(
            "nconst",
            "startYear",
            F.posexplode_outer("categories").alias("place", "category"),
        )
        .groupBy("nconst", "category")
        .agg(
            (-F.count("category")).alias("most_first"),
            F.count_if(F.zeroifnull("place") == 0).alias("titles"),
            F.collect_set("startYear").alias("years"),
        )
    )
    careers = category_stats.groupBy("nconst").agg(
        F.sum("titles").alias("titles"),
        F.min(F.struct("most_first", "category"))["category"].alias("main_category"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("years")))).alias(
            "years"
        ),
    )
    return careers.join(
        deduplicate_by_id(people, "nconst", "primaryName"), "nconst", "left"
    ).select(
        "nconst",
        "primaryName",
        "titles",
        "main_category",
        F.array_min("years").alias("first_year"),
        F.array_max("years").alias("last_year"),
        F.array_size("years").cast("long").alias("active_years"),
        _longest_year_streak(F.col("years")).alias("longest_run"),
    )


def crew_track_record(
    crew: DataFrame, titles: DataFrame, ratings: DataFrame
) -> DataFrame:
    """For each director and writer of a title, compute the count and mean rating of their titles from prior years.

    Running totals are computed over one row per year, so people with many credits do not skew the window.
    """
    crew_titles = (
        deduplicate_by_id(crew, "tconst", "directors", "writers")
        .join(
            deduplicate_by_id(titles.dropna(subset="startYear"), "tconst", "startYear"),
            "tconst",
        )
        .join(deduplicate_by_id(ratings, "tconst", "averageRating"), "tconst", "left")
    )
    crew_credits = materialize(
        explode_crew_roles(crew_titles).select(
            "tconst", "crew_role", "nconst", "startYear", "averageRating"
        ),
        "jobs",
    )
    group_keys = ["nconst", "crew_role", "startYear"]
    history_window = (
        Window.partitionBy("nconst", "crew_role")
        .orderBy("startYear")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_stats = (
        crew_credits.groupBy(*group_keys)
        .agg(
            F.count("*").alias("titles"),
            F.count("averageRating").alias("rated"),
            F.sum("averageRating").alias("points"),
        )
        .select(
            *group_keys,
            F.coalesce(F.sum("titles").over(history_window), F.lit(0)).alias(
                "earlier_titles"
            ),
            F.try_divide(
                F.sum("points").over(history_window),
                F.sum("rated").over(history_window),
            ).alias("earlier_rating"),
        )
    )
    return lookup_join(crew_credits, prior_stats, group_keys).select(
        *crew_credits.columns, "earlier_titles", "earlier_rating"
    )


def frequent_collaborators(
    credits: DataFrame, titles: DataFrame, min_titles: int = 3
) -> DataFrame:
    """Find pairs of people credited together on at least ``min_titles`` titles, with their first and last shared year."""
    filmographies = credits.select(
        F.col("nconst").alias("set_id"), F.col("tconst").alias("item")
    )
    title_years = deduplicate_by_id(titles, "tconst", "startYear").toDF("item", "value")
    pairs = find_overlapping_sets(filmographies, title_years, min_titles)
    return pairs.toDF(
        "nconst_a", "nconst_b", "shared_titles", "first_year", "last_year"
    )
