"""Time expressions that never depend on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly the given wall-clock value."""
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (TIMESTAMP_NTZ) value.

    Built from the date and time-of-day fields, which a wall-clock value has
    in every session time zone, so no daylight-saving offset creeps in.
    """
    day = F.unix_date(F.to_date(ts)).cast("long") * MICROS_PER_DAY
    clock = F.hour(ts).cast("long") * MICROS_PER_HOUR + F.minute(ts).cast("long") * MICROS_PER_MINUTE
    seconds = (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return day + clock + seconds


def epoch_seconds(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / MICROS_PER_SECOND)
