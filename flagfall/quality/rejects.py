"""Records rejected by the validation rules or the speed cap, and their rejection reasons."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, count_if, when

from flagfall.functions.columns import quoted
from flagfall.functions.numbers import percentage
from flagfall.operators.cleaning import (
    RULES,
    violates_rule,
    passes_all_rules,
    get_time_column_renames,
    with_duration,
)
from flagfall.operators.features import is_kept, kept_trips
from flagfall.sources.sinks import write_table


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return rejected records unchanged, with a ``failed_rules`` column. Supports batch and streaming input.

    The speed cap is only checked once all rules pass, so ``speed`` never appears with another reason.
    """
    failed_rules = concat_ws(",", *(when(violates_rule(rule), rule) for rule in RULES))
    original_names = {new: old for old, new in get_time_column_renames(raw).items()}
    return (
        with_duration(raw)
        .filter(~is_kept())
        .withColumn(
            "failed_rules", when(passes_all_rules(), "speed").otherwise(failed_rules)
        )
        .withColumnsRenamed(original_names)
        .select(*map(quoted, raw.columns), "failed_rules")
    )


def quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Write the rejected records and verify that the rejected and valid counts add up to the raw row count."""
    return write_table(
        get_rejected_records(raw),
        path,
        expected_rows=raw.count() - kept_trips(raw).count(),
    ).frame


def count_failures_by_file(raw: DataFrame) -> DataFrame:
    """For each file, count every rule's failures independently and the records passing cleaning and the speed cap."""
    raw_count = count("*")
    clean_count = count_if(passes_all_rules())
    valid_count = count_if(is_kept())
    return (
        with_duration(raw)
        .groupBy("source_file")
        .agg(
            raw_count.alias("raw_rows"),
            *(count_if(violates_rule(rule)).alias(f"bad_{rule}") for rule in RULES),
            clean_count.alias("clean_rows"),
            (clean_count - valid_count).alias("too_fast"),
            valid_count.alias("kept_rows"),
            percentage(valid_count, raw_count).alias("kept_pct"),
        )
    )
