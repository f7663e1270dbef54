"""Per-stage logging: messages go to Python logging immediately and are saved as files alongside the stage's output."""

import json
import logging
from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from flagfall.sources import filesystem

AUDIT_TRAIL_SCHEMA = "stage string, entry string, trip_count bigint, location_id bigint, borough string, zone_name string, detail string"


class StageLog:
    """Buffers a stage's human-readable messages, and its key metrics as machine-readable audit trail entries.

    ``save`` writes each file in a single operation, since object stores do not support appends.
    """

    def __init__(self, stage: str):
        self._stage = stage
        self._logger = logging.getLogger(f"flagfall.{stage}")
        self._lines: list[str] = []
        self._entries: list[dict] = []

    def info(self, message: str) -> None:
        self._record(logging.INFO, message)

    def warning(self, message: str) -> None:
        self._record(logging.WARNING, message)

    def error(self, message: str) -> None:
        self._record(logging.ERROR, message)

    def entry(self, name: str, **fields: int | str | None) -> None:
        """Append an audit trail entry with the given ``AUDIT_TRAIL_SCHEMA`` fields."""
        self._entries.append({"stage": self._stage, "entry": name, **fields})

    def detail(self, name: str, title: str, message: str) -> None:
        """Log a message and add it to the audit trail."""
        self.info(f"{title}: {message}")
        self.entry(name, detail=message)

    def finished(self, elapsed_seconds: float) -> None:
        self.info(f"{self._stage} finished in {elapsed_seconds:.2f} seconds")
        self.entry("seconds", detail=f"{elapsed_seconds:.2f}")

    def schema(self, title: str, df: DataFrame) -> None:
        self.info(f"{title}:\n{df.schema.treeString().rstrip()}")

    def table(self, title: str, df: DataFrame) -> list[Row]:
        """Collect, log and return all rows of a small DataFrame."""
        rows = df.collect()
        self.rows(title, df.columns, rows)
        return rows

    def rows(self, title: str, header: Sequence[str], rows: Iterable[Sequence]) -> None:
        """Log rows as an aligned text table."""
        text_rows = [
            header,
            *(["" if value is None else str(value) for value in row] for row in rows),
        ]
        widths = [max(map(len, column)) for column in zip(*text_rows)]
        lines = (
            "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
            for row in text_rows
        )
        self.info("\n".join([f"{title}:", *lines]))

    def save(self, spark: SparkSession, log_dir: str) -> None:
        filesystem.write_text(
            spark, f"{log_dir}/{self._stage}.log", "\n".join(self._lines) + "\n"
        )
        filesystem.write_text(
            spark,
            f"{log_dir}/trail/{self._stage}.json",
            "\n".join(map(json.dumps, self._entries)),
        )

    def _record(self, level: int, message: str) -> None:
        self._logger.log(level, message)
        self._lines.append(
            f"{datetime.now():%Y-%m-%d %H:%M:%S} {logging.getLevelName(level)} {message}"
        )


def read_audit_trail(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the audit trail entries from the latest run of each stage and of the overall pipeline."""
    return spark.read.schema(AUDIT_TRAIL_SCHEMA).json(f"{log_dir}/trail")
