"""How far the values of columns have moved from a reference group of rows.

Numbers are summarised by quantile sketches, which merge across tasks and hold a
few thousand values whatever the number of rows.  Texts are counted by value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_SIZE = 1600  # rank error below 0.2 %
POINTS = 400  # quantiles that stand for a distribution


def number_drift(df: DataFrame, columns: list[str], period: Column, reference: Column) -> DataFrame:
    """(period, column_name, rows, drift): the largest difference, over all values x,
    between the shares of rows with a value of at most x in a period and in the
    reference rows.  NULL and NaN count as one value below all others; ``drift`` is
    NULL without reference rows, and off by less than 0.01."""
    values = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    summaries = df.select(F.when(~reference, period).alias("period"), reference.alias("_reference"),
                          *[v.alias(c) for c, v in values.items()]).groupBy("period", "_reference").agg(
        F.count(F.lit(1)).alias("rows"), *[a for c in columns for a in (
            F.count(c).alias(f"_n_{c}"), F.kll_sketch_agg_double(c, F.lit(SKETCH_SIZE)).alias(f"_s_{c}"))])
    places = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    each = summaries.select("period", "_reference", "rows", F.explode(F.array(*[F.struct(
        F.lit(c).alias("column_name"), (1 - F.col(f"_n_{c}") / F.col("rows")).alias("missing"),
        F.when(F.col(f"_n_{c}") > 0, F.kll_sketch_get_quantile_double(f"_s_{c}", places)).alias("quantiles")) for c in columns])).alias("s")
        ).select("period", "_reference", "rows", "s.*")
    then = each.where("_reference").select("column_name", F.col("missing").alias("_missing"), F.col("quantiles").alias("_quantiles"))
    both = each.where("not _reference").drop("_reference").join(then, "column_name", "left")

    def steps(quantiles: str, missing: str, sign: int) -> Column:
        """A distribution as the steps by which its share of rows rises."""
        rise = sign * (1 - F.col(missing)) / POINTS
        return F.transform(F.coalesce(quantiles, F.array().cast("array<double>")), lambda x: F.struct(x.alias("x"), rise.alias("rise")))

    nulls = F.array(F.struct(F.lit(None).cast("double").alias("x"), (F.col("missing") - F.col("_missing")).alias("rise")))
    rises = both.select("period", "column_name", "rows", F.explode(F.concat(
        nulls, steps("quantiles", "missing", 1), steps("_quantiles", "_missing", -1))).alias("r")).select("period", "column_name", "rows", "r.*")
    up_to = Window.partitionBy("period", "column_name").orderBy(F.col("x").asc_nulls_first())  # at most 2 * POINTS + 1 rows
    gaps = rises.select("period", "column_name", "rows", F.abs(F.sum("rise").over(up_to)).alias("gap"))
    known = gaps.groupBy("period", "column_name", "rows").agg(F.max("gap").alias("drift"))
    return known.join(then.select("column_name", F.lit(True).alias("_known")), "column_name", "left").select(
        "period", "column_name", "rows", F.when(F.col("_known"), F.col("drift")).alias("drift"))


def text_drift(df: DataFrame, columns: list[str], period: Column, reference: Column) -> DataFrame:
    """(period, column_name, rows, drift): half the sum, over all values, of the
    difference between their shares in a period and in the reference rows.  NULL is a
    value.  Computed as what both do not have in common, so only shared values meet."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("c")
    counts = df.select(F.when(~reference, period).alias("period"), reference.alias("_reference"), cells).select(
        "period", "_reference", "c.*").groupBy("period", "_reference", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("period", "_reference", "column_name").agg(F.sum("n").alias("rows"))
    now, then = counts.where("not _reference").alias("now"), counts.where("_reference").alias("then")
    rows, all_rows = totals.where("not _reference").drop("_reference"), totals.where("_reference").select("column_name", F.col("rows").alias("_rows"))
    sizes = rows.join(all_rows, "column_name", "left")
    same = [F.col("now.column_name") == F.col("then.column_name"), F.col("now.value").eqNullSafe(F.col("then.value"))]
    met = now.join(then, reduce(lambda a, b: a & b, same)).select(
        F.col("now.period").alias("_p"), F.col("now.column_name").alias("_c"), F.col("now.n").alias("_a"), F.col("then.n").alias("_b"))
    at = (sizes["period"] == met["_p"]) & (sizes["column_name"] == met["_c"])
    common = F.coalesce(F.sum(F.least(F.col("_a") / F.col("rows"), F.col("_b") / F.col("_rows"))), F.lit(0.0))
    return sizes.join(met, at, "left").groupBy("period", "column_name", "rows", "_rows").agg(common.alias("_common")).select(
        "period", "column_name", "rows", F.when(F.col("_rows").isNotNull(), F.greatest(F.lit(0.0), 1 - F.col("_common"))).alias("drift"))
