"""Helpers for ``YYYY-MM`` months and scheduled run times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"

# The monthly run is scheduled for this day and UTC hour.
RUN_DAY = 5
RUN_HOUR = 8


def month_index(month: Column) -> Column:
    """Convert ``YYYY-MM`` to a sequential integer index for month arithmetic."""
    return month.substr(1, 4).cast("int") * 12 + month.substr(6, 2).cast("int") - 1


def month_name(index: Column) -> Column:
    """Format a month index as ``YYYY-MM``. This is the inverse of :func:`month_index`."""
    return F.format_string("%04d-%02d", F.floor(index / 12), index % 12 + 1)


def scheduled_time(snapshot_date: Column) -> Column:
    """Return the scheduled load timestamp for ``snapshot_date``."""
    return F.timestamp_seconds(
        (F.unix_date(snapshot_date).cast("bigint") * 24 + RUN_HOUR) * 3600
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
