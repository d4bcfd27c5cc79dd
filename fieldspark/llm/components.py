"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.llm.storage import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node; root is the least node reachable.

    Alternates two star contractions until the links no longer change: each
    node hands its larger neighbours, then its smaller ones, to the least
    neighbour it knows.  Every step is a grouped minimum and a join, so no
    component is ever gathered in one task, and joins merge sorted rows, so that
    no table of links is ever built up in the driver's memory; the number of
    steps grows with the logarithm of the longest chain.
    """
    links = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select(
            "node", F.least("low", "node").alias("low"))
        links = (both.join(least.hint("merge"), "node").where("root > node")
                 .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        least = links.groupBy("node").agg(F.min("root").alias("low"))
        moved = links.join(least.hint("merge"), "node")
        links = stored(
            moved.where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
            .unionByName(least.select("node", F.col("low").alias("root"))).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return links
        before = now
