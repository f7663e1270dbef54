"""Tests for query plan properties that have little effect on small tables but are critical at scale."""

import random
import re
from datetime import datetime, timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from flagfall.analytics.queries import pickup_gap_after_dropoff, poolable_trips
from flagfall.catalog import discover_queries, load_query_sql
from flagfall.operators import crowding, joins
from flagfall.plans.interactive import explain_text
from flagfall.reports.dashboard import trip_facts
from flagfall.reports.queries import borough_analysis, hourly_analysis
from flagfall.sources.tables import LAYOUT_TABLES, Tables
from flagfall.workspace import materialize, new_work_folder, get_shared_folder
from tests import awkward
from tests.compare import assert_matches_sql, assert_same_table
from tests.records import trip, write_tables
from tests.work import recorded

# The JVM does not JIT-compile methods larger than this many bytes, so they run several times slower.
JIT_LIMIT = 8_000

SINGLE_SCAN_JOBS = [
    "overall_metrics",
    "top_pickup_zones",
    "borough_share",
    "peak_periods",
    "dashboard_cube",
    "duplicate_profile",
    "unmatched_zone_ids",
    "origin_destination_matrix",
    "airport_traffic",
    "zone_hourly_net_flow",
    "borough_hour_speeds",
    "route_travel_times",
    "peak_concurrent_trips",
    "revenue_change_drivers",
]
# These jobs need an initial scan to find reversals or skewed hours.
DOUBLE_SCAN_JOBS = [
    "net_revenue_after_reversals",
    "pickup_gap_after_dropoff",
    "poolable_trips",
]


@pytest.fixture
def setting(spark):
    """Yield a function that sets a Spark session config for the duration of one test."""
    changed_keys = []

    def set_conf(key: str, value: str) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture(scope="module")
def raw_rows(spark, sample_dir) -> int:
    return Tables(spark, sample_dir).raw().count()


@pytest.mark.parametrize("name", SINGLE_SCAN_JOBS + DOUBLE_SCAN_JOBS)
def test_jobs_limit_trip_scans_and_aggregate_before_shuffle(
    spark, sample_dir, raw_rows, tmp_path, name
):
    with recorded(spark, tmp_path) as metrics:
        result_df = discover_queries()[name](spark, sample_dir)
        plan = explain_text(result_df, "simple")
        result_df.write.format("noop").mode("overwrite").save()
    assert metrics.rows_read("trips.parquet") == raw_rows * (
        2 if name in DOUBLE_SCAN_JOBS else 1
    )
    [scan] = re.findall(r"FileScan .*trips\.parquet", plan)
    above_scan = plan[: plan.index(scan)]
    assert "HashAggregate" in above_scan[above_scan.rindex("Exchange") :]
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)


def test_only_reversals_and_their_candidates_are_shuffled(
    spark, sample_dir, raw_rows, tmp_path
):
    with recorded(spark, tmp_path) as metrics:
        discover_queries()["net_revenue_after_reversals"](spark, sample_dir).collect()
    assert metrics.shuffled_rows < raw_rows / 50


def test_reissue_diff_pushes_down_source_file_filter(spark, sample_dir):
    plan = explain_text(discover_queries()["reissue_diff"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*In\(source_file", plan)


def test_join_fallback_for_long_file_list_preserves_results(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 1)
    query = discover_queries()["reissue_diff"]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, load_query_sql(query))


def test_report_prunes_columns_and_pushes_down_filters(spark, sample_dir):
    plan = explain_text(hourly_analysis(spark, sample_dir))
    read_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    timestamp_columns = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    assert read_columns == [
        *timestamp_columns,
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "total_amount",
    ]
    assert "GreaterThanOrEqual(fare_amount,2.5)" in pushed_filters
    assert "LessThanOrEqual(passenger_count,9)" in pushed_filters


def test_zone_report_aggregates_before_join(spark, sample_dir):
    plan = explain_text(borough_analysis(spark, sample_dir), "simple")
    assert plan.index("Join") < plan.index("HashAggregate(keys=[pulocationid")


@pytest.mark.parametrize("layout", LAYOUT_TABLES)
def test_cleaning_and_features_fit_one_codegen_stage_under_jit_limit(
    spark, sample_dir, layout
):
    [size] = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_text(Tables(spark, sample_dir).kept(layout), "codegen"),
    )
    assert int(size) < JIT_LIMIT


def test_lookup_is_broadcast_only_within_size_limit(
    spark, awkward_dir, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = Tables(spark, awkward_dir)
    broadcast_df = trip_facts(tables.kept(), tables.zones())
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
    shuffled_df = trip_facts(tables.kept(), tables.zones())

    assert "hashpartitioning" not in explain_text(broadcast_df)
    assert "Broadcast" not in explain_text(shuffled_df)
    assert_same_table(shuffled_df, broadcast_df)


@pytest.mark.parametrize("crowded_rows", [1, 20])
@pytest.mark.parametrize("query", [pickup_gap_after_dropoff, poolable_trips])
def test_splitting_skewed_hours_preserves_results(
    spark, tmp_path, monkeypatch, query, crowded_rows
):
    rng = random.Random(2)
    offsets = [
        timedelta(seconds=30 * rng.randrange(300), microseconds=rng.randrange(-1, 2))
        for _ in range(3_000)
    ]
    skewed_trips = [
        trip(
            datetime(2023, 6, 1, 22) + offset,
            passenger_count=rng.randint(1, 9),
            dolocationid=rng.choice([1, 2]),
        )
        for offset in offsets
    ]
    data_dir = write_tables(tmp_path, trips=awkward.tables()["trips"] + skewed_trips)
    monkeypatch.setattr(crowding, "CROWDED_ROWS", crowded_rows)
    assert_matches_sql(query(spark, data_dir), data_dir, load_query_sql(query))


def test_skewed_group_is_split_evenly_and_other_groups_are_not_split(spark):
    row_count = 3 * (crowding.CROWDED_ROWS + 200_000)
    events_df = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS zone", "id AS instant", "1 AS n"
    )
    skewed_groups = crowding.find_skewed_groups(events_df, ["zone"])
    split_df = crowding.split_skewed_groups(
        events_df,
        skewed_groups,
        period=row_count // 10,
        summary=[F.sum("n").alias("n")],
    )

    sizes = (
        split_df.groupBy("zone", "part")
        .agg(count("*").alias("rows"), F.sum("n").alias("n"))
        .collect()
    )

    assert max(size.rows for size in sizes) < row_count / 50
    assert {size.n for size in sizes if size.zone == -1} == {row_count // 3}
    assert {size.part for size in sizes if size.zone != -1} == {0}


def test_intermediate_results_are_written_to_shared_folder(spark, shared_dir):
    checkpoints_before = set(shared_dir.rglob("rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_dir.rglob("rdd-*")) - checkpoints_before
    assert "Range" not in explain_text(materialized_df)
    assert new_work_folder(spark, "job").startswith(f"{shared_dir}/job-")


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
