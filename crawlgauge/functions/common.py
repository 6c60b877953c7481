"""Column helpers for numbers, dates, arrays and maps."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 9
SECONDS_PER_DAY = 86_400


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise evaluate it at each use, and once per element inside an array function.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def string_array(values: Iterable[str]) -> Column:
    """Return a string array literal, which may be empty."""
    return F.lit(list(values)).cast("array<string>")


def round_stable(value: Column) -> Column:
    """Round to nine decimals to remove order-dependent floating-point noise in distributed sums."""
    return F.round(value, DECIMALS)


def min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    """Map ``low`` to 0 and ``high`` to 1, without clamping. Return 0 if the bounds are equal."""
    span = F.lit(high) - F.lit(low)
    return F.when(F.abs(span) < 10**-DECIMALS, 0.0).otherwise((value - low) / span)


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def utc_week_start(time: Column) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    return F.trunc(utc_day(time), "week")


def collect_map(key_col: str, value_col: str) -> Column:
    """Aggregate a group of bounded size, such as a top-k list, into one map ordered by key."""
    return F.map_from_entries(
        F.sort_array(F.collect_list(F.struct(key_col, value_col)))
    )
