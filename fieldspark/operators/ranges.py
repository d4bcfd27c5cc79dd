"""Totals of the facts around each row: how many, how much and the latest in a
range of time before or after it.

A fact counts for the rows whose range it lies in, which is a range of time
itself.  It therefore becomes two events, one where it comes into the range
and one where it leaves, and a running sum over events and rows gives each row
its totals.  The work grows with the number of rows, not with the pairs within
range, and as-of joins are the special case that asks for the latest fact.

Running sums are cut into blocks of time, and what earlier blocks hold is
carried over from a table with one row per key and block.  So a key with a
third of all rows is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldspark.sources.tables import stored

DAY = 86_400


def seconds(ts: Column) -> Column:
    """A zoneless time as whole seconds since 1970."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts).cast("bigint")


def range_totals(rows: DataFrame, facts: DataFrame, keys: list[str], ranges: dict[str, tuple[int | None, int]],
                 time: str = "at", value: str | None = None, block: int = 30 * DAY) -> DataFrame:
    """Add to ``rows`` what ``facts`` of the same keys amount to per range.

    ``time`` names a non-NULL column of whole seconds on both sides.  A range
    ``name: (since, until)`` holds the facts from ``since`` to ``until`` seconds
    after the row's own time, both included and negative for earlier ones;
    ``since`` None means from the start.  Each range adds ``n_<name>``, the number
    of facts, ``total_<name>``, the exact sum of the decimal column ``value``, and
    ``latest_<name>``, the time of the latest fact; without any they are 0, 0 and
    NULL.  Facts with a NULL key count for no row.
    """
    amount = F.sum(F.col(value)) if value else F.lit(0)
    moments = facts.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys], F.lit(True))).groupBy(
        *keys, time).agg(F.count(F.lit(1)).alias("_n"), F.coalesce(amount, F.lit(0)).cast("decimal(38,10)").alias("_v"))

    def events(name: str | None, shift: int, sign: int) -> DataFrame:
        """Facts as they come into (sign 1) or leave (-1) one range."""
        measures = []
        for r in ranges:
            mine = r == name
            measures += [(F.col("_n") * sign if mine else F.lit(0)).cast("bigint").alias(f"n_{r}"),
                         (F.col("_v") * sign if mine else F.lit(0)).cast("decimal(38,10)").alias(f"total_{r}"),
                         (F.col(time) if mine and sign > 0 else F.lit(None)).cast("bigint").alias(f"latest_{r}")]
        return moments.select(*keys, (F.col(time) + shift).alias("_at"), F.lit(None).cast(row_type).alias("_row"), *measures)

    asked = rows.select(*keys, F.col(time).cast("bigint").alias("_at"), F.struct(*rows.columns).alias("_row"))
    row_type = asked.schema["_row"].dataType
    parts = [asked.select("*", *[c for r in ranges for c in (
        F.lit(0).cast("bigint").alias(f"n_{r}"), F.lit(0).cast("decimal(38,10)").alias(f"total_{r}"),
        F.lit(None).cast("bigint").alias(f"latest_{r}"))])]
    for name, (since, until) in ranges.items():
        parts.append(events(name, -until, 1))
        if since is not None:
            parts.append(events(name, 1 - since, -1))
    timeline = stored(reduce(DataFrame.unionByName, parts).withColumn("_block", F.floor(F.col("_at") / block)))

    added = [f"{kind}_{r}" for r in ranges for kind in ("n", "total", "latest")]
    folds = {c: F.max if c.startswith("latest_") else F.sum for c in added}
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = timeline.groupBy(*keys, "_block").agg(*[folds[c](c).alias(c) for c in added]).select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_block").alias("_b"),
        *[folds[c](c).over(earlier).alias(f"_{c}") for c in added])
    so_far = Window.partitionBy(*keys, "_block").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = timeline.select(*keys, "_block", "_row", *[folds[c](c).over(so_far).alias(c) for c in added]).where("_row is not null")
    same = reduce(lambda a, b: a & b, [running[k] == blocks[f"_k{i}"] for i, k in enumerate(keys)], running["_block"] == blocks["_b"])
    joined = running.join(blocks, same, "left")
    out = []
    for r in ranges:
        n = F.coalesce(F.col(f"_n_{r}"), F.lit(0)) + F.col(f"n_{r}")
        out += [n.alias(f"n_{r}"), (F.coalesce(F.col(f"_total_{r}"), F.lit(0)) + F.col(f"total_{r}")).alias(f"total_{r}"),
                F.when(n > 0, F.greatest(f"_latest_{r}", f"latest_{r}")).alias(f"latest_{r}")]
    return joined.select("_row.*", *out)
