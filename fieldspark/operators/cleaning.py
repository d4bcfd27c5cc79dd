"""Row filters, projections and typed casts for raw text feeds."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T



def drop_null_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-NULL."""
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def drop_sentinel_rows(df: DataFrame, cols: Iterable[str], sentinel: str = "NA") -> DataFrame:
    """Drop rows where any listed column is exactly the sentinel text.

    The comparison is on the value as it stands: ``' NA '`` survives unless
    the column was trimmed first.  NULL values are not dropped here.
    """
    cond = None
    for c in cols:
        term = F.col(c).isNull() | (F.col(c) != F.lit(sentinel))
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def unless_misfit(value: Column, misfits: dict[str, tuple[Column, Column]]) -> Column:
    """``value``, or failure of the job where any condition is met.

    ``misfits`` maps a message to a condition (never NULL) and the text to report.
    """
    failed = reduce(lambda a, b: a | b, [condition for condition, _ in misfits.values()])
    message = F.coalesce(*[F.when(condition, F.concat(F.lit(f"{m}: "), text))
                           for m, (condition, text) in misfits.items()])
    return F.when(failed, F.raise_error(message)).otherwise(value)


def fail_where(df: DataFrame, misfits: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Fail the job on a row that meets any condition; pass all others on.

    The conditions form a row filter, so they are evaluated whichever columns a
    later step reads.
    """
    return df.where(unless_misfit(F.lit(True), misfits))


def fill_null_strings(df: DataFrame, value: str = "") -> DataFrame:
    """Replace NULL with ``value`` in every text column; no rows are removed
    and non-text columns are left alone."""
    return df.select([
        F.coalesce(F.col(f.name), F.lit(value)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def select_by_type(schema: T.StructType, types: tuple[type, ...] = (T.StringType,)) -> list[str]:
    """Names of the columns whose type is one of ``types``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, types)]


def filter_year_range(df: DataFrame, ts: Column | str, first: int, last: int) -> DataFrame:
    """Keep rows whose timestamp falls in the years ``first``..``last``.

    Written as a half-open range on the timestamp itself so that it can be
    pushed to the scan when the column is stored as a timestamp.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    lo = F.make_timestamp_ntz(F.lit(first), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(last + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return df.where((col >= lo) & (col < hi))


def is_missing(col: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating point columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()
