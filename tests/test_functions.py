"""Tests comparing the column functions with plain Python and with the slower Spark built-ins they replace."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from flagfall.functions import clock, numbers
from flagfall.functions.columns import explode_rows, map_code_to_name
from tests.compare import column_values, to_rows
from tests.records import INF, NAN, from_arrow

TIMES = [
    datetime(1, 1, 1),
    datetime(1969, 4, 27, 2, 30, 0, 500_000),  # In a DST gap in the session time zone
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(1970, 1, 1),
    datetime(2023, 3, 12, 2, 30, 0, 1),  # Also in a DST gap
    datetime(2023, 11, 5, 1, 30, 59, 250_000),  # Ambiguous: occurs twice when DST ends
    datetime(9999, 12, 31, 23, 59, 59, 999_999),
]


@pytest.fixture
def apply(spark):
    """Apply a column function to a list of values."""

    def apply_to_values(function, values):
        return column_values(
            from_arrow(spark, pa.table({"x": values})).select(function("x").alias("y")),
            "y",
        )

    return apply_to_values


def test_two_decimals_matches_builtin_round_exactly(apply):
    rng = random.Random(1)
    midpoints = [
        (cents + 0.5) / 100
        for cents in (
            *range(-2_000, 2_000),
            *(rng.randrange(10**15) for _ in range(2_000)),
        )
    ]
    near_midpoints = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-INF, INF)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.uniform(-6, 20) for _ in range(20_000)
    ]
    values = [
        *midpoints,
        *near_midpoints,
        *random_values,
        0.0,
        -0.0,
        -0.001,
        1e308,
        NAN,
        INF,
        -INF,
        None,
    ]
    actual = apply(numbers.two_decimals, values)
    expected = apply(lambda value: F.round(value, 2), values)
    assert list(map(repr, actual)) == list(map(repr, expected))


def test_cents_rounds_half_away_from_zero(apply):
    assert apply(numbers.cents, [1.005, -1.005, 0.29, 0.004, 1500.0, None]) == [
        101,
        -101,
        29,
        0,
        150_000,
        None,
    ]


def test_only_whole_numbers_in_range_become_integers(apply):
    values = [2.0, -0.0, -(2.0**63), 2.0**63, 1.5, NAN, INF, None]
    assert apply(numbers.whole_or_null, values) == [
        2,
        0,
        -(2**63),
        None,
        None,
        None,
        None,
        None,
    ]


def test_non_finite_values_become_null(apply):
    assert apply(numbers.finite_or_null, [1e308, -1.0, NAN, INF, -INF, None]) == [
        1e308,
        -1.0,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "unit"),
    [
        (clock.epoch_micros, timedelta(microseconds=1)),
        (clock.epoch_seconds, timedelta(seconds=1)),
        (lambda timestamp: clock.time_bucket(timestamp, 900), timedelta(seconds=900)),
    ],
)
def test_epoch_conversions_use_wall_clock_time_and_round_down(apply, function, unit):
    assert apply(function, [*TIMES, None]) == [
        *((ts - datetime(1970, 1, 1)) // unit for ts in TIMES),
        None,
    ]


def test_month_labels(apply):
    labels = apply(
        lambda ts: clock.format_month_index(clock.month_index_from_timestamp(ts)),
        [*TIMES, None],
    )
    assert labels == [*(f"{ts.year:04}-{ts.month:02}" for ts in TIMES), None]


def test_month_index_from_filename_uses_first_valid_month(apply):
    months = {
        "trips_2023-01.parquet": "2023-01",
        "2023-13_2022-12_2021-01": "2022-12",
        "23-01": None,
        "": None,
    }
    assert apply(
        lambda name: clock.format_month_index(clock.month_index_from_filename(name)),
        list(months),
    ) == list(months.values())


def test_unmapped_codes_get_default_name(apply):
    codes = [1.0, 3.0, 2.0, 1.5, -1.0, 1e30, NAN, None]
    names = apply(
        lambda code: map_code_to_name(code, {1: "one", 3: "three"}, "?"), codes
    )
    assert names == ["one", "three", "?", "?", "?", "?", "?", "?"]


def test_explode_rows_returns_one_row_per_tuple(spark):
    exploded = explode_rows(
        ("side", "value"), (lit("own"), "id"), (lit("next"), col("id") + 1)
    )
    assert to_rows(spark.range(5, 6).select(exploded)) == [("own", 5), ("next", 6)]
