"""Duplicate or out-of-order batches must produce the same tables as a single batch containing all updates."""

from pyspark.sql import functions as F

from filmstrata.definitions import load_sql
from filmstrata.incremental.star import add_new_genres, refresh_fact_partitions
from filmstrata.incremental.titles import merge_title_changes
from filmstrata.layers.gold import final_fact, load_gold, title_dimension
from filmstrata.layers.queries import stored_gold, load_scratch_silver
from filmstrata.layers.serving import resolve_fact_dimensions
from filmstrata.plans.catch_up import catch_up
from filmstrata.sinks.tables import Layer
from filmstrata.sources.extracts import Extracts
from tests.catalogue import DELIVERY, START, write_extracts
from tests.comparison import assert_matches_sql
from tests.support import bag, data_files, local_path


def upsert(change_id: int, tconst: str, title_type: str, genres: str) -> tuple:
    return (
        tconst,
        title_type,
        "New",
        "New",
        "0",
        "2020",
        None,
        None,
        genres,
        change_id,
        "upsert",
        START,
        START,
    )


def delete(change_id: int, tconst: str) -> tuple:
    return tconst, *[None] * 8, change_id, "delete", START, START


def test_catch_up_handles_overlapping_out_of_order_batches(spark, odd, layer):
    silver = load_scratch_silver(spark, odd.folder)
    load_gold(silver, layer, ["fact_final"])
    for excluded_remainder in (0, 1):
        updates = odd.rating_updates.where(F.col("update_id") % 3 != excluded_remainder)
        catch_up(
            silver,
            layer,
            updates,
            odd.title_updates.where(F.col("change_id") % 3 != excluded_remainder),
        )

    ratings = silver.read("title_ratings")
    titles = silver.read("title_basics")
    assert_matches_sql(
        ratings.drop("update_id", "bucket"),
        load_sql("incremental", "merged_ratings"),
        odd.folder,
    )
    assert_matches_sql(
        titles.drop("changed_at", "bucket"),
        load_sql("incremental", "merged_titles"),
        odd.folder,
    )
    assert_matches_sql(
        resolve_fact_dimensions(layer), load_sql("plans", "caught_up_fact"), odd.folder
    )

    title_facts, people_facts, dim_titles = map(
        layer.read, ["fact_title_related", "fact_people_related", "dim_titles"]
    )
    assert bag(final_fact(title_facts, people_facts, dim_titles)) == bag(
        layer.read("fact_final")
    )

    rebuilt = Layer.scratch(spark, "gold")
    load_gold(silver, rebuilt, ["fact_final"])
    assert bag(resolve_fact_dimensions(layer)) == bag(resolve_fact_dimensions(rebuilt))
    assert bag(title_dimension(dim_titles)) == bag(rebuilt.read("dim_titles"))
    assert bag(title_facts.drop("genre_id", "bucket")) == bag(
        rebuilt.read("fact_title_related").drop("genre_id")
    )


def test_only_partitions_of_changed_titles_are_rewritten(spark, tmp_path):
    changes = [upsert(1, "tt2", "video", "Action"), delete(2, "tt3"), delete(3, "tt8")]
    extracts = Extracts(
        spark, write_extracts(tmp_path, DELIVERY | {"title_updates": changes})
    )
    gold = stored_gold(spark, extracts.folder, "fact_final")
    movie_partition = gold.location("fact_final", "titleType=movie")
    files_before = data_files(movie_partition)

    assert refresh_fact_partitions(gold, extracts.ratings, extracts.title_updates) == {
        ("short", None),
        ("video", 2020),
    }
    assert files_before and data_files(movie_partition) == files_before
    assert list(local_path(gold.location("fact_final")).glob("titleType=short/*")) == []
    updated_df = (
        gold.read("fact_final")
        .where("tconst = 'tt2'")
        .select("genre_id", "titleType", "startYear")
    )
    assert bag(updated_df) == bag([(3, "video", 2020)])


def test_outer_join_star_schema_keeps_updated_title_without_genres(
    spark, layer, tmp_path
):
    changes = [upsert(1, "tt2", "video", "")]
    extracts = Extracts(
        spark, write_extracts(tmp_path, DELIVERY | {"title_updates": changes})
    )
    load_gold(extracts, layer, ["fact_final"], outer=True)
    rewritten_partitions = refresh_fact_partitions(
        layer, extracts.ratings, extracts.title_updates
    )
    assert rewritten_partitions == {("short", None), ("video", 2020)}
    updated_df = (
        layer.read("fact_final").where("tconst = 'tt2'").select("genre_id", "titleType")
    )
    assert bag(updated_df) == bag([(None, "video")])


def test_new_genres_preserve_existing_surrogate_keys(spark, tmp_path):
    changes = [
        upsert(1, "tt2", "short", "Western,Drama,,Noir"),
        upsert(2, "tt2", "short", "Action,Western"),
    ]
    extracts = Extracts(
        spark, write_extracts(tmp_path, DELIVERY | {"title_updates": changes})
    )
    gold = stored_gold(spark, extracts.folder, "dim_genres")
    for max_change_id in (1, 2, 2):
        genres = add_new_genres(
            gold, extracts.title_updates.where(F.col("change_id") <= max_change_id)
        )
    assert bag(genres.drop("added_at")) == bag(
        zip(["Comedy", "Drama", "Noir", "Western", "Action"], range(1, 6))
    )
