"""Calendar values that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / MICROS_PER_DAY).cast("int"))
