"""Calendar arithmetic on timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(col: Column | str) -> Column:
    """Start of the wall-clock hour of a TIMESTAMP_NTZ, still without time zone.

    ``date_trunc`` returns a session-time-zone TIMESTAMP; rebuilding the value
    from its fields keeps the result independent of the session's zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_seconds(c: Column | str) -> Column:
    """Whole seconds of clock time since 1970, the same in every time zone for timestamps without one."""
    return F.unix_date(F.to_date(c)).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)
