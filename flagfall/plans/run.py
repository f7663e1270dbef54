"""Pipeline runner: executes stages in order, writes a log per stage and saves progress so that a run can resume."""

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators.frames import create_literal_df
from flagfall.plans.stage_log import StageLog
from flagfall.plans.stages import STAGES, RunContext, RunPaths, Stage, StageOutput
from flagfall.sources import filesystem
from flagfall.sources.sinks import require_no_path_overlap

SUMMARY_SCHEMA = "stage_no int, stage string, status string, trips_read bigint, rows_written bigint, elapsed_seconds double"

logger = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a stage fails. Subsequent stages are not started."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage


class StageRecord(NamedTuple):
    """Summary of a completed stage. Status is ``ok`` if this run executed it, or ``skipped`` if a previous run did."""

    stage_no: int
    stage: str
    status: str
    trips_read: int
    rows_written: int
    elapsed_seconds: float


def run_stage(spark: SparkSession, paths: RunPaths, stage: Stage) -> StageOutput:
    """Run one stage and write its log, even if the stage fails."""
    return _execute_stage(_create_validated_run(spark, paths), stage)


def run_stages(
    spark: SparkSession,
    paths: RunPaths,
    *,
    resume: bool = False,
    stages: Sequence[Stage] = STAGES,
) -> DataFrame:
    """Run the pipeline stages in order, stopping at the first failure. Return one summary row per stage.

    With ``resume``, a stage completed by a previous run is skipped if its inputs and outputs are unchanged.
    Every other stage runs and overwrites its previous output.
    """
    run = _create_validated_run(spark, paths)
    records = []
    progress = _read_progress(run) if resume else {}
    with _open_stage_log(run, "run") as log:
        for stage_no, stage in enumerate(stages, 1):
            checkpoint = progress.pop(stage.name, None)
            is_current = checkpoint is not None and checkpoint["files"] == run.stamp(
                *stage.reads, *stage.writes
            )
            if not is_current:
                _save_progress(run, progress)
                start_time = time.monotonic()
                output = _execute_stage(run, stage)
                metrics = (
                    output.trips_read,
                    output.rows_written,
                    time.monotonic() - start_time,
                )
                checkpoint = {
                    "figures": metrics,
                    "files": run.stamp(*stage.reads, *stage.writes),
                }
            progress[stage.name] = checkpoint
            _save_progress(run, progress)
            records.append(
                StageRecord(
                    stage_no,
                    stage.name,
                    "skipped" if is_current else "ok",
                    *checkpoint["figures"],
                )
            )
            log.info(
                f"{stage.name}: {records[-1].status}, {records[-1].elapsed_seconds:.2f} seconds"
            )
    return create_literal_df(spark, records, SUMMARY_SCHEMA)


def _create_validated_run(spark: SparkSession, paths: RunPaths) -> RunContext:
    for output_path in (
        paths.clean,
        paths.transformed,
        paths.report_sums,
        paths.results,
        paths.logs,
    ):
        require_no_path_overlap(
            spark, output_path, *filter(None, (paths.raw, paths.zones))
        )
    return RunContext(spark, paths)


def _execute_stage(run: RunContext, stage: Stage) -> StageOutput:
    try:
        with _open_stage_log(run, stage.name) as log:
            return stage.work(run, log)
    except Exception as error:
        raise StageFailed(stage.name, error) from error


@contextmanager
def _open_stage_log(run: RunContext, name: str) -> Iterator[StageLog]:
    """Yield a stage log and save it with the elapsed time on both success and failure."""
    log, start_time = StageLog(name), time.monotonic()
    try:
        yield log
        log.finished(time.monotonic() - start_time)
    except Exception as error:
        log.error(
            f"{name} failed after {time.monotonic() - start_time:.2f} seconds: {error}"
        )
        raise
    finally:
        log.save(run.spark, run.paths.logs)


def _progress_file(run: RunContext) -> str:
    return f"{run.paths.logs}/progress.json"


def _save_progress(run: RunContext, progress: dict) -> None:
    filesystem.write_text(
        run.spark, _progress_file(run), json.dumps(progress, indent=2)
    )


def _read_progress(run: RunContext) -> dict:
    """Load the metrics and file fingerprint recorded when each stage completed."""
    if not filesystem.exists(run.spark, _progress_file(run)):
        return {}
    try:
        return json.loads(filesystem.read_text(run.spark, _progress_file(run)))
    except ValueError:
        logger.warning("the record of progress is cut off; starting over")
        return {}
