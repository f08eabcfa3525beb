"""Epoch conversions that do not depend on the session time zone.

Event and order times are epoch microseconds, message arrival times epoch
milliseconds, all meant as UTC. Dates and times of day are computed from the
integers themselves (days since the epoch, microseconds into the day), so the
result is the same whatever ``spark.sql.session.timeZone`` says, daylight
saving gaps included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000



MICROS_PER_SECOND = 1_000_000


def _floor_div(value: Column, divisor: int) -> Column:
    """``value // divisor`` in exact integer arithmetic (rounding toward minus infinity)."""
    d = F.lit(divisor).cast("bigint")
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def _whole_days(value: Column, per_day: int) -> Column:
    """Days since the epoch, rounded down."""
    return _floor_div(value, per_day).cast("int")


def micros_of_day(micros: Column) -> Column:
    """Microseconds since UTC midnight."""
    return F.pmod(micros, F.lit(MICROS_PER_DAY).cast("bigint"))


def utc_hour(micros: Column) -> Column:
    return _floor_div(micros_of_day(micros), 3600 * MICROS_PER_SECOND).cast("int")


def utc_minute(micros: Column) -> Column:
    return F.pmod(_floor_div(micros_of_day(micros), 60 * MICROS_PER_SECOND), F.lit(60)).cast("int")


def utc_second(micros: Column) -> Column:
    """Whole seconds of the minute."""
    return F.pmod(_floor_div(micros_of_day(micros), MICROS_PER_SECOND), F.lit(60)).cast("int")


def utc_time_string(micros: Column) -> Column:
    """UTC time of day as 'HH:mm:ss.SSSSSS'."""
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND).cast("bigint"))
    return F.format_string(
        "%02d:%02d:%02d.%06d", utc_hour(micros), utc_minute(micros), utc_second(micros), fraction
    )


def micros_to_timestamp(micros: Column) -> Column:
    """Epoch microseconds to a TIMESTAMP, exact to the microsecond."""
    return F.timestamp_micros(micros)


def micros_to_date(micros: Column) -> Column:
    """UTC calendar date of epoch microseconds."""
    return F.date_from_unix_date(_whole_days(micros, MICROS_PER_DAY))


def millis_to_date(millis: Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(_whole_days(millis, MILLIS_PER_DAY))


def epoch_text_to_date(text: Column) -> Column:
    """UTC date of epoch microseconds given as text; NULL when the text is not an integer."""
    integer = text.rlike(r"^[+-]?[0-9]+$")
    return F.when(integer, micros_to_date(text.try_cast("bigint")))
