"""Convert between epoch seconds and dates, independent of the session or system time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    trunc,
    when,
)

from cartlake.functions.names import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def date_to_epoch(day: dt.date) -> int:
    """Return the epoch seconds at midnight UTC on the given date."""
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def utc_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date, or null outside the years 1 to 9999."""
    epoch = as_column(epoch)
    in_range = epoch.between(
        date_to_epoch(dt.date.min), date_to_epoch(dt.date.max) + SECONDS_PER_DAY - 1
    )
    return when(
        in_range, date_from_unix_date(floor(epoch / SECONDS_PER_DAY).try_cast("int"))
    )


def zoned_date(epoch: ColumnOrName, time_zone: str) -> Column:
    """Convert epoch seconds to a date in `time_zone`, a region ID or an offset such as '-03:00'."""
    utc_timestamp = timestamp_add(
        "SECOND", epoch, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("date")


def month_label(date: ColumnOrName) -> Column:
    """Format a date as 'yyyy-MM'."""
    return date_format(date, "yyyy-MM")


def utc_month(epoch: ColumnOrName) -> Column:
    """Return the first day of the UTC month, a cheaper grouping key than the month label."""
    return trunc(utc_date(epoch), "month")
