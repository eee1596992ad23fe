"""Parsing of the text times found in the raw tables.

Card times are local wall-clock ISO text; transfer times carry an offset
(``-03:00``), a ``Z`` (UTC) or nothing (already local). Results are
``timestamp_ntz`` so they never depend on the session time zone.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?$"
ISO_WITH_OFFSET = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?)(Z|[+-]\d{2}:\d{2})?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(text: str | Column) -> Column:
    """Strict ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text -> timestamp_ntz; else null."""
    s = _col(text)
    return F.when(s.rlike(ISO_LOCAL), s.try_cast("timestamp_ntz"))


def local_time_at_offset(text: str | Column, target_offset_minutes: int = -180) -> Column:
    """ISO text with optional offset -> wall-clock time at ``target_offset_minutes``.

    ``Z`` means UTC; a missing offset means the text is already local.
    Unreadable text gives null.
    """
    s = F.trim(_col(text))
    body = F.regexp_extract(s, ISO_WITH_OFFSET, 1)
    zone = F.regexp_extract(s, ISO_WITH_OFFSET, 3)
    readable = s.rlike(ISO_WITH_OFFSET)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    zone_minutes = (
        F.when(zone == "Z", F.lit(0))
        .when(zone == "", F.lit(target_offset_minutes))
        .otherwise(sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int")))
    )
    shift = F.lit(target_offset_minutes) - zone_minutes
    written = body.try_cast("timestamp_ntz")
    return F.when(readable, F.timestamp_add("MINUTE", shift, written))


def epoch_seconds(ts: str | Column, *, wall_clock_type: bool = True) -> Column:
    """Whole seconds since 1970-01-01 00:00, floored; null stays null.

    For ``timestamp_ntz`` (``wall_clock_type=True``) the wall-clock value is
    taken as UTC; for an instant ``timestamp`` the instant's epoch seconds.
    Neither depends on the session time zone.
    """
    t = _col(ts)
    if wall_clock_type:
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        micros = F.timestamp_diff("MICROSECOND", epoch, t)
    else:
        micros = F.unix_micros(t)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def weekday(ts: str | Column) -> Column:
    """1 = Sunday .. 7 = Saturday of the wall-clock date."""
    return F.dayofweek(_col(ts))
