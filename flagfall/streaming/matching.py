"""Streaming jobs with unbounded per-trip state: deduplication and reversal matching.

The state grows with the number of trips, so it is kept in Parquet tables instead of the state store. Matching records
share a pickup time, so a batch reads only the stored days it has pickups on and semi-joins them with the keys of its
late records. History is never shuffled as long as those keys are small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_date, unix_date
from pyspark.sql.streaming import DataStreamWriter

from flagfall.functions.clock import month_index_from_timestamp
from flagfall.operators.features import get_valid_records
from flagfall.operators.frames import union_by_name
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.reduction import reduce_by_key
from flagfall.quality.duplicates import TRIP_KEY
from flagfall.quality.revenue import REVERSAL_KEY, get_charges_and_reversals
from flagfall.stores.versions import VersionedTable
from flagfall.streaming.job import StreamJob, computed_once
from flagfall.workspace import materialize


class TripDeduplication(StreamJob):
    """Emits each valid trip once, with the clean table's schema, however late its duplicates arrive."""

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "trips": _with_day_and_month(
                get_valid_records(raw)
            ).writeStream.foreachBatch(self._append_unseen)
        }

    def read(self) -> DataFrame:
        return self.table("trips").read_all().drop("month", "day", "version")

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        history = _BatchHistory(self.table("trips"), batch_id, struct(*TRIP_KEY))
        deduplicated_df = reduce_by_key(
            batch_df, TRIP_KEY, lambda trips: trips.dropDuplicates(list(TRIP_KEY))
        )
        with computed_once(deduplicated_df):
            history.append(
                history.unknown(deduplicated_df), _collect_pickup_days(deduplicated_df)
            )


class ReversalMatching(StreamJob):
    """Emits each reversed trip once, as soon as both the trip and its reversal have arrived, in either order."""

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        transactions = _with_day_and_month(
            get_charges_and_reversals(raw).filter("pickup_datetime IS NOT NULL")
        )
        return {"matches": transactions.writeStream.foreachBatch(self._append_matches)}

    def read(self) -> DataFrame:
        return self.table("matches").read_all().select(*REVERSAL_KEY)

    def _append_matches(self, batch_df: DataFrame, batch_id: int) -> None:
        key = struct(*REVERSAL_KEY)
        tables = map(self.table, ("trips", "reversals", "matches"))
        trip_history, reversal_history, match_history = (
            _BatchHistory(table, batch_id, key) for table in tables
        )
        with computed_once(batch_df):
            new_trips = batch_df.filter("NOT is_reversal").drop("is_reversal")
            new_reversals = batch_df.filter("is_reversal").drop("is_reversal")
            same_batch_matches = _filter_by_key(
                new_trips, key, new_reversals, "left_semi"
            )
            cross_batch_matches = reversal_history.known(new_trips), trip_history.known(
                new_reversals
            )
            matches = materialize(
                union_by_name([same_batch_matches, *cross_batch_matches]).distinct()
            )
            match_history.append(
                match_history.unknown(matches), _collect_pickup_days(matches)
            )
            reversal_history.append(new_reversals, _collect_pickup_days(new_reversals))
            trip_history.append(new_trips, _collect_pickup_days(new_trips))


class _BatchHistory:
    """Records from earlier batches, partitioned by month and sorted by day, with their days tracked in metadata."""

    def __init__(self, table: VersionedTable, batch_id: int, key: Column):
        self._table = table
        self._version = batch_id
        self._key = key
        self._days = {
            (month, day) for month, day in table.notes(batch_id).get("days", [])
        }

    def known(self, df: DataFrame) -> DataFrame:
        """Return the stored records whose key appears in ``df``."""
        overlapping_days = self._days and self._days & _collect_pickup_days(df)
        if not overlapping_days:
            return df.limit(0)
        months, epoch_days = zip(*overlapping_days)
        day_filter = col("day").isin(*epoch_days)
        history_df = self._table.read_all(
            self._version, "month={" + ",".join(map(str, set(months))) + "}"
        )
        matches = _filter_by_key(
            history_df.filter(day_filter), self._key, df.filter(day_filter), "left_semi"
        )
        return matches.drop("version")

    def unknown(self, df: DataFrame) -> DataFrame:
        """Return the records in ``df`` whose key is not in the history."""
        if not self._days:
            return df
        return _filter_by_key(df, self._key, materialize(self.known(df)), "left_anti")

    def append(self, df: DataFrame, days: set[tuple[int, int]]) -> None:
        sorted_df = df.hint("rebalance", "month").sortWithinPartitions("month", "day")
        self._table.publish(
            sorted_df,
            self._version + 1,
            ["month"],
            lambda: {"days": sorted(self._days | days)},
        )


def _filter_by_key(
    df: DataFrame, key: Column, other_df: DataFrame, how: str
) -> DataFrame:
    """Apply a semi or anti join. The join key is a struct, so its fields are compared null-safely."""
    keys = broadcast_if_small(other_df.select(key.alias("other_key")))
    return df.join(keys, key == col("other_key"), how)


def _with_day_and_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "day": unix_date(to_date("pickup_datetime")),
            "month": month_index_from_timestamp("pickup_datetime"),
        }
    )


def _collect_pickup_days(df: DataFrame) -> set[tuple[int, int]]:
    """Collect the distinct pickup (month, day) pairs to the driver. The result size is bounded by the date range."""
    return set(map(tuple, df.select("month", "day").distinct().collect()))
