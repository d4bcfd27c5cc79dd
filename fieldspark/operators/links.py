"""Groups of things that share something, directly or through others.

Everything that shares a value is tied to the smallest member that holds it, so
a value held by a third of all members costs one link each, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.sources.tables import stored


def shared_value_links(df: DataFrame, member: str, value: str) -> DataFrame:
    """(high, low): each member and the smallest one with the same non-NULL value."""
    held = df.where(F.col(value).isNotNull()).select(member, value).distinct()
    smallest = held.groupBy(value).agg(F.min(member).alias("low"))
    return held.join(smallest, value).where(F.col(member) > F.col("low")).select(F.col(member).alias("high"), "low").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(member, group_id) of every linked member; the group is named by its smallest.

    ``links`` has columns ``high`` and ``low``.  In turns, each member hands its
    larger and then its smaller neighbours to the smallest one it knows, until
    every link ends at its group's smallest member.  Long chains shorten at every
    turn, and each step is a grouped minimum and a join, so no group is gathered.
    """
    links, state = stored(links), None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        known = both.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
        larger = both.join(known, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state:
            return links.select(F.col("high").alias("member"), F.col("low").alias("group_id"))
        state = now
