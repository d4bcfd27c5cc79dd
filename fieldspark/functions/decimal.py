"""Exact decimal means.

Spark's ``avg`` on decimals keeps only four more places than its input, and a
later cast rounds again, so a value can be rounded twice.  Here the exact
decimal sum is divided by the row count to 20 places before it is cast.  A
mean of up to 10 billion rows that is no tie differs from one before the 20th
place, so the first rounding never makes a tie and the result is that of a
single rounding half away from zero.  (Integer division of decimals gives the
same, but takes many times as long.)

Means are computed in two steps so the same partial results serve batch
jobs and incremental (streaming) ones: aggregate ``sum`` and ``count``
into named columns, then finish with :func:`rounded_quotient`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_quotient(total: str, count: str, in_scale: int, out_scale: int,
                     precision: int) -> Column:
    """``total / count`` rounded half away from zero to ``out_scale`` places.

    ``total`` names an exact decimal column with ``in_scale`` places (a
    ``sum`` of decimals) and ``count`` a row-count column.  The result is a
    ``decimal(precision, out_scale)``; a zero count gives NULL.
    """
    # 18 digits before the point leave 20 of Spark's 38 for the places of the quotient.
    value = f"CAST(CAST(`{total}` AS DECIMAL({18 + in_scale},{in_scale})) / `{count}` AS DECIMAL({precision},{out_scale}))"
    return F.expr(f"CASE WHEN `{count}` > 0 THEN {value} END")
