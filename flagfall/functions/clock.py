"""Wall-clock arithmetic on ``timestamp_ntz`` values.

Taxi meters record local time without a time zone, so these functions are independent of the session time zone and DST.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    sequence,
    unix_micros,
    unix_timestamp,
    when,
)

from flagfall.functions.columns import ColumnOrName, as_column, map_code_to_name

# English weekday names, keyed by Spark's dayofweek.
WEEKDAYS = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}
WEEKEND_DAYS = (1, 7)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
HOURS_PER_DAY = 24

_EPOCH = date(1970, 1, 1)
_SECONDS_FROM_YEAR_1_TO_1970 = int((_EPOCH - date.min).total_seconds())
_YEAR_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a literal, which allows predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down.

    ``unix_timestamp`` is by far the cheapest option, but it rounds up pre-1970 times, which a clock reset can produce.
    """
    time = as_column(time)
    pre_epoch_seconds = (time - start_of_day(date.min)).cast(
        "bigint"
    ) - _SECONDS_FROM_YEAR_1_TO_1970
    return when(time < start_of_day(_EPOCH), pre_epoch_seconds).otherwise(
        unix_timestamp(time)
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since the Unix epoch. UTC offsets are whole seconds, so the cast preserves the fraction."""
    subsecond_micros = pmod(
        unix_micros(as_column(time).cast("timestamp")), MICROS_PER_SECOND
    )
    return epoch_seconds(time) * MICROS_PER_SECOND + subsecond_micros


def time_bucket(time: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains the timestamp."""
    return floor(epoch_seconds(time) / bucket_seconds)


def explode_hours_of_day() -> Column:
    """Generate one row for each hour of the day, 0 to 23."""
    return explode(sequence(lit(0), lit(HOURS_PER_DAY - 1)))


def weekday_name(day_of_week: ColumnOrName) -> Column:
    """Map a ``dayofweek`` value to its English name, regardless of locale."""
    return map_code_to_name(day_of_week, WEEKDAYS)


def month_index(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return months since year 0, so consecutive months differ by one even across year boundaries."""
    return as_column(year) * 12 + as_column(month) - 1


def month_index_from_timestamp(time: ColumnOrName) -> Column:
    """Return the month index of a timestamp."""
    return month_index(F.year(time), F.month(time))


def format_month_index(index: ColumnOrName) -> Column:
    """Format a month index as ``YYYY-MM``, preserving nulls. Formatting is slow, so apply it after aggregating."""
    index = as_column(index)
    return when(
        isnotnull(index),
        format_string("%04d-%02d", floor(index / 12), pmod(index, 12) + 1),
    )


def month_index_from_filename(file_name: ColumnOrName) -> Column:
    """Return the month index of the first valid ``YYYY-MM`` in a file name, or null if there is none."""
    return month_index_from_timestamp(
        regexp_extract(file_name, _YEAR_MONTH_PATTERN, 0).try_cast("date")
    )
