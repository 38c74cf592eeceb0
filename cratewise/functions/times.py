"""Time conversions that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_SECONDS = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400
# 0001-01-01 and 9999-12-31 as days since the Unix epoch.
_FIRST_DAY, _LAST_DAY = -719_162, 2_932_896


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounding down."""
    return F.unix_seconds(timestamp)


def iso_from_epoch(seconds: Column) -> Column:
    """Whole epoch seconds as UTC text such as ``2024-05-28T08:08:25``."""
    timestamp = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))


def epoch_from_iso(text: Column, time_zone: str = "UTC") -> Column:
    """Parse a ``YYYY-MM-DDTHH:MM:SS`` local time in ``time_zone`` to epoch seconds. Any other input returns NULL."""
    timestamp = F.concat(text, F.lit(f" {time_zone}")).try_cast("timestamp")
    return F.when(text.rlike(_ISO_SECONDS), epoch_seconds(timestamp).cast("double"))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, clamped to the range 0001-01-01 to 9999-12-31."""
    days = F.floor(seconds / _SECONDS_PER_DAY)
    clamped_days = (
        F.when(days < _FIRST_DAY, _FIRST_DAY)
        .when(days > _LAST_DAY, _LAST_DAY)
        .otherwise(days)
    )
    return F.date_from_unix_date(clamped_days.cast("int"))


def utc_month_number(seconds: Column) -> Column:
    """Convert epoch seconds to a sequential index of UTC calendar months."""
    date = utc_date(seconds)
    return F.year(date) * 12 + F.month(date)
