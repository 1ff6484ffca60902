"""Delivery latency metrics for the update feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmstrata.functions.times import to_micros, micros_between, utc_date
from filmstrata.operators.dedup import count_duplicates
from filmstrata.operators.stacking import union_tables
from filmstrata.sources.feeds import RATING_UPDATES, TITLE_UPDATES


def summarise_delivery_delays(
    rating_updates: DataFrame,
    title_changes: DataFrame,
    late_threshold: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return event, redelivery and late event counts and the maximum delay per update feed and UTC arrival date."""

    def compute_delays(
        df: DataFrame, id_column: str, event_time_column: str
    ) -> DataFrame:
        delay = micros_between(event_time_column, "landed_at")
        return df.select(id_column, utc_date("landed_at"), delay).toDF(
            "id", "landed_on", "delay"
        )

    delays_by_feed = {
        RATING_UPDATES.table: compute_delays(
            rating_updates, "update_id", "exported_at"
        ),
        TITLE_UPDATES.table: compute_delays(title_changes, "change_id", "changed_at"),
    }
    return (
        count_duplicates(union_tables(delays_by_feed))
        .groupBy("table_name", "landed_on")
        .agg(
            F.count("*").alias("events"),
            F.sum(F.col("copies") - 1).alias("redeliveries"),
            F.count_if(F.col("delay") > to_micros(late_threshold)).alias("late_events"),
            (F.max("delay") / to_micros(timedelta(hours=1))).alias(
                "longest_delay_hours"
            ),
        )
    )
