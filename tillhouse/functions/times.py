"""UTC timestamp helpers that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
)

MICROS_PER_HOUR = 3_600_000_000


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` holding its UTC wall-clock time."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return to_utc_ntz(timestamp).cast("date")


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_HOUR)))
