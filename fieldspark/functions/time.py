"""Parsing and calendar expressions for zoneless local time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_leniently(col: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``, NULL where it is
    no such time; the session's time zone has no part in it."""
    shaped = F.when(col.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), col)
    return shaped.try_cast("timestamp_ntz")


def parse_minute_leniently(col: Column) -> Column:
    """Parse ``month/day/year hour:minute`` text, leading zeros optional, to
    ``timestamp_ntz``; NULL where it is no such time."""
    shape = "^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})$"
    iso = F.regexp_replace(col, shape, "$3-$1-$2 $4:$5")
    return F.when(col.rlike(shape), iso).try_cast("timestamp_ntz")


def truncate_to_minute(col: Column) -> Column:
    """Floor a zoneless timestamp to its minute.

    Rebuilt from its fields so that it stays zoneless; ``date_trunc`` would
    pass through the session time zone.
    """
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col),
                                F.hour(col), F.minute(col), F.lit(0))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Hour, minute, month, year, day of week (Sunday 0) and ISO week."""
    return {
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "day_of_week": F.dayofweek(ts) - F.lit(1),
        "week_of_year": F.weekofyear(ts),
    }
