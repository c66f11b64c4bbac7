"""Date and ``timestamp_ntz`` helpers. All results are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal. ``lit`` would apply the system time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` or a date (at midnight) to microseconds since the Unix epoch."""
    seconds = (moment.cast("timestamp_ntz") - timestamp_ntz_literal(EPOCH)).cast(
        "decimal(24,6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def epoch_millis(moment: Column) -> Column:
    """Return milliseconds since the Unix epoch, floored even for timestamps before 1970."""
    micros = to_epoch_micros(moment)
    return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`to_epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, timestamp_ntz_literal(EPOCH))
