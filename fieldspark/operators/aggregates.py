"""Grouped aggregates: exact minute means and sums, distinct values,
value counts and monthly distinct counts.

All of them are plain ``groupBy`` aggregates, so Spark combines partial
results map-side before the shuffle; a hot key (one sensor sending a tenth
of all readings) costs one partial row per task, not a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.functions.decimal import rounded_quotient


def mean_partials(measures: dict[str, Column]) -> list[Column]:
    """Exact partial results (sum and count) for each measure."""
    out = []
    for name, col in measures.items():
        out.append(F.sum(col).alias(f"_sum_{name}"))
        out.append(F.count(col).alias(f"_n_{name}"))
    return out


def finish_means(df: DataFrame, keys: list[str], scales: dict[str, int],
                 out_scale: int = 6, precision: int = 22,
                 prefix: str = "avg_") -> DataFrame:
    """Turn the partials of :func:`mean_partials` into rounded means."""
    return df.select(*keys, *[
        rounded_quotient(f"_sum_{m}", f"_n_{m}", s, out_scale, precision).alias(f"{prefix}{m}")
        for m, s in scales.items()
    ])


def minute_avg(df: DataFrame, keys: list[str], measures: dict[str, Column],
               scales: dict[str, int], out_scale: int = 6,
               precision: int = 22) -> DataFrame:
    """Exact mean of each measure per group, rounded half away from zero.

    ``measures`` maps an output suffix to a decimal column; ``scales`` gives
    each one's number of decimal places.  Outputs are ``avg_<name>``.
    """
    partial = df.groupBy(*keys).agg(*mean_partials(measures))
    return finish_means(partial, keys, scales, out_scale, precision)


def value_counts(df: DataFrame, col: str, out: str = "count") -> DataFrame:
    """Rows per non-NULL value, most frequent first, ties by value."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias(out))
              .orderBy(F.col(out).desc(), F.col(col).asc()))


def monthly_distinct(df: DataFrame, ts: str, ids: dict[str, str],
                     approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-NULL ids per calendar year and month, with row counts.

    ``ids`` maps an output name to an id column.  With ``approx_rsd`` the
    counts come from HyperLogLog sketches (``approx_count_distinct``),
    which merge map-side and never shuffle the ids themselves.
    """
    aggs = []
    for name, col in ids.items():
        if approx_rsd is None:
            aggs.append(F.count_distinct(F.col(col)).alias(name))
        else:
            aggs.append(F.approx_count_distinct(F.col(col), approx_rsd).alias(name))
    return (df.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
              .agg(*aggs, F.count(F.lit(1)).alias("rows")))


def yearly_mean(monthly: DataFrame, value: str, out: str) -> DataFrame:
    """Mean over the months present in each year (missing months don't count)."""
    return monthly.groupBy("year").agg(F.avg(F.col(value).cast("double")).alias(out))
