"""Row-level diffs between revisions of a monthly file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, least, lit

from flagfall.functions.columns import quoted
from flagfall.operators.joins import broadcast_if_small, filter_by_values
from flagfall.workspace import materialize


def diff_revisions(original_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Count the unchanged, removed and added rows in each reissued revision relative to the previous one.

    Records have no primary key, so revisions are compared as multisets of whole rows, and an update counts as one
    removal and one addition. Each record is tagged with the comparisons it belongs to, so a single aggregation
    counts both sides. The scan skips files that were never reissued.
    """
    key_cols = [*map(quoted, original_df.columns), "revision"]
    superseded_df = _get_superseded_records(original_df, reissued_df).select(
        *key_cols, lit(True).alias("is_before")
    )
    row_counts_df = (
        superseded_df.union(reissued_df.select(*key_cols, lit(False)))
        .groupBy(*key_cols)
        .agg(
            count_if("is_before").alias("before"),
            count_if(~col("is_before")).alias("after"),
        )
    )
    before = F.sum("before")
    after = F.sum("after")
    unchanged = F.sum(least("before", "after"))
    return row_counts_df.groupBy("source_file", "revision").agg(
        before.alias("rows_before"),
        after.alias("rows_after"),
        unchanged.alias("unchanged_rows"),
        (before - unchanged).alias("removed_rows"),
        (after - unchanged).alias("added_rows"),
    )


def _get_superseded_records(
    original_df: DataFrame, reissued_df: DataFrame
) -> DataFrame:
    """Return the records of every superseded revision, labeled with the ``revision`` that replaced them."""
    previous_revision = lag("revision").over(
        Window.partitionBy("source_file").orderBy("revision")
    )
    revisions_df = materialize(
        reissued_df.select("source_file", "revision")
        .distinct()
        .withColumn("earlier", previous_revision)
    )
    successors_df = broadcast_if_small(revisions_df)
    superseded_df = filter_by_values(original_df, revisions_df, "source_file")
    first_revisions_df = superseded_df.join(
        successors_df.filter("earlier IS NULL"), "source_file"
    )
    later_revisions_df = reissued_df.withColumnRenamed("revision", "earlier").join(
        successors_df, ["source_file", "earlier"]
    )
    return first_revisions_df.unionByName(later_revisions_df)
