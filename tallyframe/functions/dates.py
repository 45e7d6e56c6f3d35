"""Date and hour expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)
MICROS_PER_DAY = 86_400_000_000


def parse_date(text: Column) -> Column:
    """Parse the date from a string like ``2014-01-13 09:05:59``; null for any other input."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def parse_hour(text: Column) -> Column:
    """Parse the hour from a timestamp string accepted by :func:`parse_date`."""
    return F.substring(text, 12, 2).try_cast("int")


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    epoch_days = F.call_function("div", midnight_micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(epoch_days.cast("int"))
