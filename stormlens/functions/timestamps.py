"""Post creation times.

Posts carry ``created_at`` as text, usually ``Sat Aug 24 10:15:00 +0000 2024``.  The
weekday is ignored (it may be wrong), the month may be in any case and the day may have
one digit; the offset is applied, giving a UTC instant.  A plain
``yyyy-MM-dd HH:mm:ss`` is read as UTC.  Anything else, including impossible dates
such as Feb 30, gives null.  Hour buckets are computed from epoch seconds so they are
UTC whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_created_at(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    after_weekday = F.regexp_replace(F.regexp_replace(c, r"^\S+\s+", ""), r"\s+", " ")
    return F.coalesce(
        F.try_to_timestamp(after_weekday, F.lit("MMM d HH:mm:ss Z yyyy")),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour containing ``ts`` (null stays null)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of day, 0-23, as int."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
