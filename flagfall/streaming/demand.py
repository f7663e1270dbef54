"""Streaming demand aggregates: hourly windows per zone, sliding windows per borough, and pickup sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import month_index_from_timestamp, time_bucket
from flagfall.functions.columns import ColumnOrName
from flagfall.operators.features import kept_trips
from flagfall.operators.joins import broadcast_if_small, with_pickup_zone
from flagfall.operators.measures import measures, get_sum_exprs
from flagfall.streaming.job import StreamJob, merge_by_month, upsert_windows

SESSION_GAP_SECONDS = 900

_SESSION_COLUMNS = (
    "pulocationid",
    "spell_start",
    "spell_end",
    "trip_count",
    "total_revenue_usd",
)


class HourlyZoneDemand(StreamJob):
    """Aggregates pickups, passengers and revenue per zone ID in one-hour tumbling windows."""

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_df = (
            kept_trips(raw)
            .filter("pulocationid IS NOT NULL")
            .groupBy(F.window("pickup_datetime", "1 hour"), "pulocationid")
            .agg(
                *get_sum_exprs("trips", "revenue"),
                F.sum("passenger_count").alias("passengers"),
            )
            .select(
                col("window.start").alias("window_start"),
                "pulocationid",
                *measures(
                    trip_count="trips",
                    passengers="passengers",
                    total_revenue_usd="revenue",
                ),
            )
        )
        return {
            "hours": upsert_windows(
                hourly_df, self.monthly_table("hours"), ["window_start", "pulocationid"]
            )
        }

    def read(self) -> DataFrame:
        return self.monthly_table("hours").read().drop("month")


class SlidingBoroughRevenue(StreamJob):
    """Aggregates trips and revenue per pickup borough in one-hour windows that slide every 15 minutes."""

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        windowed_df = (
            with_pickup_zone(kept_trips(raw), broadcast_if_small(self.zones), "borough")
            .groupBy(F.window("pickup_datetime", "1 hour", "15 minutes"), "borough")
            .agg(*get_sum_exprs("trips", "revenue"))
            .select(
                col("window.start").alias("window_start"),
                col("window.end").alias("window_end"),
                "borough",
                *measures(trip_count="trips", total_revenue_usd="revenue"),
            )
        )
        return {
            "windows": upsert_windows(
                windowed_df, self.monthly_table("windows"), ["window_start", "borough"]
            )
        }

    def read(self) -> DataFrame:
        return self.monthly_table("windows").read().drop("month")


class BusySpells(StreamJob):
    """Sessionizes pickups per zone, splitting on gaps over ``SESSION_GAP_SECONDS``. Late trips may merge sessions.

    Pickups in a time bucket of that length always share a session, so each batch is pre-aggregated to one partial
    session per zone and bucket. This bounds the merge input by the time range, however busy a zone is, whereas a
    session window would send all of a zone's pickups to one task. Stored sessions are split at month boundaries so
    that a batch merges only with the months it affects, and are recombined on read.
    """

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        pickups = kept_trips(raw).filter("pulocationid IS NOT NULL")
        single_trips = pickups.select(
            "pulocationid", "pickup_datetime", "pickup_datetime", lit(1), "total_amount"
        )
        sessions = single_trips.toDF(*_SESSION_COLUMNS).withColumn(
            "month", month_index_from_timestamp("spell_start")
        )
        return {"spells": sessions.writeStream.foreachBatch(self._merge)}

    def read(self) -> DataFrame:
        sessions = self.monthly_table("spells").read()
        gap = make_dt_interval(secs=lit(SESSION_GAP_SECONDS))
        near_month_boundary = month_index_from_timestamp(
            col("spell_start") - gap
        ) != month_index_from_timestamp(col("spell_end") + gap)
        return _merge_adjacent_sessions(
            sessions.filter(near_month_boundary)
        ).unionByName(sessions.filter(~near_month_boundary).drop("month"))

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = _aggregate_sessions(
            batch_df, time_bucket("spell_start", SESSION_GAP_SECONDS), "month"
        )
        sessions_table = self.monthly_table("spells")
        merge_by_month(
            partial_sessions,
            sessions_table,
            batch_id,
            lambda existing_df, new_df: _merge_adjacent_sessions(
                existing_df.unionByName(new_df), "month"
            ),
        )


def _merge_adjacent_sessions(sessions: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge a zone's sessions that overlap or are within the session gap. One session may fully contain another."""
    window = Window.partitionBy("pulocationid", *extra_keys).orderBy(
        "spell_start", "spell_end"
    )
    max_previous_end = F.max("spell_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("spell_start") > max_previous_end + make_dt_interval(
        secs=lit(SESSION_GAP_SECONDS)
    )
    session_id = count_if("starts_spell").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _aggregate_sessions(
        sessions.withColumn("starts_spell", is_new_session).withColumn(
            "spell", session_id
        ),
        "spell",
        *extra_keys,
    )


def _aggregate_sessions(
    sessions: DataFrame, session_key: ColumnOrName, *extra_keys: str
) -> DataFrame:
    """Aggregate partial sessions into one row per zone, ``extra_keys`` and ``session_key``."""
    aggregated_df = sessions.groupBy("pulocationid", *extra_keys, session_key).agg(
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("trip_count").alias("trip_count"),
        F.sum("total_revenue_usd").alias("total_revenue_usd"),
    )
    return aggregated_df.select(*_SESSION_COLUMNS, *extra_keys)
