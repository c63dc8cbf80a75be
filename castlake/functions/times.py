"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

Spark's ``date_trunc`` and ``unix_micros`` convert via the session time zone, which shifts
timestamps that fall in a daylight saving time gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(time: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    seconds = (time - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(19,6)"
    )
    return (seconds * _MICROS_PER_SECOND).cast("bigint")


def hour_start(time: Column) -> Column:
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(time), F.month(time), F.day(time), F.hour(time), zero, zero
    )


def completed_years(start: Column, end: Column) -> Column:
    """Return the full years between two dates (anniversary inclusive); null if ``end < start``."""
    before_anniversary = F.month(end) * 100 + F.day(end) < F.month(start) * 100 + F.day(
        start
    )
    return F.when(
        start <= end, F.year(end) - F.year(start) - before_anniversary.cast("int")
    )
