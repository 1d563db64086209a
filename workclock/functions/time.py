"""Time arithmetic on wall-clock TIMESTAMP_NTZ values.

All durations are carried as BIGINT microseconds since 1970-01-01 00:00 (wall
clock).  Working on NTZ values keeps every day 24 hours long, whatever the
session time zone, and keeps the arithmetic inside whole-stage codegen.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_us(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 to a TIMESTAMP_NTZ value (NULL stays NULL).

    Built from the value's own fields (day number, hour, minute, seconds with
    fraction), so no session time zone is consulted: a wall-clock time inside a
    daylight-saving gap of the session zone keeps its exact value.
    """
    t = _col(ts)
    return (F.unix_date(t.cast("date")).cast("long") * F.lit(DAY_US)
            + F.hour(t).cast("long") * F.lit(HOUR_US)
            + F.minute(t).cast("long") * F.lit(MINUTE_US)
            + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long"))


def from_epoch_us(us) -> Column:
    """Inverse of :func:`epoch_us`: a TIMESTAMP_NTZ value from epoch microseconds."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(_EPOCH))


def floor_div(x, m: int) -> Column:
    """Exact integer floor division of a BIGINT column by a positive constant."""
    x = _col(x)
    return ((x - F.pmod(x, F.lit(m))) / F.lit(m)).cast("long")


def hour_start(ts) -> Column:
    """A TIMESTAMP_NTZ value truncated to its hour, without consulting a time zone."""
    us = epoch_us(ts)
    return from_epoch_us(floor_div(us, HOUR_US) * F.lit(HOUR_US))


def week_monday(ts) -> Column:
    """The Monday (DATE) of the week holding a timestamp or date."""
    d = _col(ts).cast("date")
    return F.date_sub(d, F.pmod(F.dayofweek(d) + F.lit(5), F.lit(7)))


def round_minutes(us) -> Column:
    """Microseconds to whole minutes, rounded once, halves away from zero, as INT."""
    us = _col(us)
    mag = floor_div(F.abs(us) + F.lit(MINUTE_US // 2), MINUTE_US)
    return (F.signum(us).cast("long") * mag).cast("int")
