"""Streaming job tests that feed micro-batches one at a time and replay them to simulate a failure before commit."""

from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest

from filmstrata.layers.gold import load_gold
from filmstrata.sinks.tables import Layer
from filmstrata.sources.feeds import (
    NAME_UPDATES,
    RATING_UPDATES,
    TITLE_EPISODE,
    TITLE_UPDATES,
)
from filmstrata.streaming import people
from filmstrata.streaming.batches import EventLog, EventSnapshot
from filmstrata.streaming.feed_files import ingest_landed_files
from tests.catalogue import START, write_delivery
from tests.support import bag, data_files, create_df

MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: int):
    """Return the timestamp `minutes` after START. Minute 60 starts a new day and a new week in the event logs."""
    return START + timedelta(minutes=minutes)


def update(
    update_id: int,
    minutes: int,
    votes="100",
    tconst="tt1",
    rating="8.0",
    delay_minutes=0,
) -> tuple:
    return (
        tconst,
        rating,
        votes,
        update_id,
        timestamp_at(minutes),
        timestamp_at(minutes + delay_minutes),
    )


def make_change(change_id: int, minutes: int, op="upsert", tconst="tt1") -> tuple:
    return (
        tconst,
        *[None] * 8,
        change_id,
        op,
        timestamp_at(minutes),
        timestamp_at(minutes),
    )


def test_log_compaction_preserves_events_and_deduplication(spark, layer):
    log = EventLog(layer, "log", "update_id", "exported_at", fold_every=3)
    for batch_id in [0, 1, 2, 3, 3]:
        batch_df = create_df(
            spark, RATING_UPDATES.delivered_schema, [update(0, 0), update(batch_id, 0)]
        )
        with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
            assert [
                row.update_id for row in log.add(batch_df, batch_id).new.collect()
            ] == [batch_id]
        assert (
            sum(
                call.args[0].startswith("INSERT OVERWRITE")
                for call in sql_spy.call_args_list
            )
            <= 1
        )
    assert bag(log.rows().select("update_id")) == bag(zip(range(4)))
    assert {Path(name).parent.name for name in data_files(layer.path("log"))} == {
        "batch_id=-3",
        "batch_id=3",
    }


def test_snapshot_reduces_old_weeks_to_latest_event_per_key_until_late_event_arrives(
    spark, layer
):
    log = EventLog(layer, "log", "update_id", "exported_at")
    snapshot = EventSnapshot(
        layer, "settled", ["tconst"], ["exported_at"], open_weeks=1
    )

    def process_batch(batch_id: int, *days: int) -> list[int]:
        rows = [
            update(day, day * MINUTES_PER_DAY, tconst=f"tt{day % 2}") for day in days
        ]
        batch_df = create_df(spark, RATING_UPDATES.delivered_schema, rows)
        return sorted(
            row.update_id
            for row in snapshot.history(log.add(batch_df, batch_id)).collect()
        )

    assert process_batch(0, 2, 3, 30, 31, 60) == [2, 3, 30, 31, 60]
    assert process_batch(1, 200) == [31, 60, 200]
    assert process_batch(2, 300) == process_batch(2, 300) == [31, 200, 300]
    assert process_batch(3, 55) == process_batch(3, 55) == [3, 31, 55, 200, 300]
    assert process_batch(4, 401) == [55, 300, 401]


def test_landed_files_are_ingested_into_bronze_and_silver_exactly_once(
    spark, layer, tmp_path
):
    silver = Layer.scratch(spark, "silver")
    episode_row = ("tt2", '"tt1', " 01", "3.0")
    for delivery_index, rows in enumerate(
        [[episode_row, episode_row], [], [episode_row, ("tt3", "\\N", "", "2")]]
    ):
        write_delivery(tmp_path / f"drop-{delivery_index}", {TITLE_EPISODE.table: rows})
        (tmp_path / f"drop-{delivery_index}" / "unfinished.tsv.tmp").write_text(
            "not yet"
        )
        stored_df = ingest_landed_files(str(tmp_path), TITLE_EPISODE, layer, silver)
    assert bag(stored_df) == {("tt2", '"tt1', 1, None): 3, ("tt3", None, None, 2): 1}
    assert bag(layer.read(TITLE_EPISODE.table)) == {
        episode_row: 3,
        ("tt3", None, None, "2"): 1,
    }


def test_rejects_streaming_into_batch_loaded_table(odd, layer, tmp_path):
    layer.write(TITLE_EPISODE.table, odd.delivered(TITLE_EPISODE))
    with pytest.raises(ValueError, match="would hide its rows"):
        ingest_landed_files(str(tmp_path), TITLE_EPISODE, layer, layer)
