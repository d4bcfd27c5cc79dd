"""Joins of the star schema.

None of them carries a join hint: adaptive execution measures each side
at run time and turns a join into a broadcast join only when that side is
under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it stays a
sort-merge join whose skewed partitions are split
(``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_time_category(left: DataFrame, right: DataFrame, ts: str,
                       left_key: str, right_key: str,
                       left_cols: list[str], right_cols: list[str]) -> DataFrame:
    """Inner equi-join on the minute and a category named differently on
    each side.  NULL minutes never match.  One row per matching pair."""
    r = right.select(F.col(ts).alias("_r_ts"), F.col(right_key).alias("_r_key"),
                     *[F.col(c).alias(f"_r_{c}") for c in right_cols])
    joined = left.join(r, (left[ts] == r["_r_ts"]) & (left[left_key] == r["_r_key"]), "inner")
    return joined.select(*[left[c] for c in left_cols],
                         *[r[f"_r_{c}"].alias(c) for c in right_cols])


def join_keep_left(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner equi-join returning the left columns only, once per match.

    Unlike a semi join, a left row appears once for every matching right
    row.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = None
    for k in keys:
        term = left[k] == r[f"_r_{k}"]
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").select(*[left[c] for c in left.columns])


def semi_join_singletons(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL key occurs exactly once.

    The per-key counts are a partial aggregate (skew-safe); the semi join
    keeps each matching row once.
    """
    singles = (df.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 1)
                 .select(key))
    return df.join(singles, key, "left_semi")


def missing_keys(fact: DataFrame, dimension: DataFrame, keys: list[str]) -> DataFrame:
    """Count the fact rows whose key equals that of no dimension row.

    One row: ``rows``; ``null_rows``, those with a NULL in the key;
    ``orphan_rows``, those whose complete key is missing; ``orphan_keys``, the
    distinct keys among them.  Both sides are reduced to distinct keys before
    the join, so a hot key costs one row.
    """
    incomplete = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    held = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    known = dimension.select(*keys).distinct().withColumn("_known", F.lit(True))
    orphan = F.col("_known").isNull() & ~incomplete

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0)).cast("bigint")

    return held.join(known, keys, "left").agg(
        total(F.lit(True)).alias("rows"), total(incomplete).alias("null_rows"),
        total(orphan).alias("orphan_rows"), F.count_if(orphan).alias("orphan_keys"))
