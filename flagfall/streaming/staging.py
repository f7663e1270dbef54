"""Clean and transform trip files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from flagfall.operators.features import kept_trips
from flagfall.quality.rejects import get_rejected_records
from flagfall.streaming.job import StreamJob, append_to_files


class TripStaging(StreamJob):
    """Writes each incoming record exactly once, either as a valid trip with derived features or to quarantine."""

    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "trips": append_to_files(kept_trips(raw), f"{self.folder}/trips"),
            "quarantine": append_to_files(
                get_rejected_records(raw), f"{self.folder}/quarantine"
            ),
        }

    def trips(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/trips")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")

    def read(self) -> DataFrame:
        """Return valid and rejected row counts and the revenue from valid trips per source file."""
        valid_df = self.trips().select(
            "source_file", lit(True).alias("is_kept"), "total_amount"
        )
        rejected_df = self.quarantined().select("source_file", lit(False), lit(0.0))
        return (
            valid_df.union(rejected_df)
            .groupBy("source_file")
            .agg(
                count_if("is_kept").alias("kept_rows"),
                count_if(~col("is_kept")).alias("rejected_rows"),
                F.sum("total_amount").alias("total_revenue_usd"),
            )
        )
