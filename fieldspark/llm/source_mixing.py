"""Mix documents so that each source comes near a target number of words.

Targets share out the wanted words by source weight.  No document is taken more
than twice, so a source's target stops at twice its words and the excess is
shared out again among the others.

Entropy balancing then finds how often to take each document: among all rates
that meet the word targets, those that stay closest to taking every document
once.  They are tilted exponentially by the document's words::

    rate / (2 - rate) = exp(tilt * words)         with one tilt per source

so a source that must shrink gives up few long documents rather than many short
ones, and keeps as many different texts as possible.  The tilts solve a convex
dual problem.  Newton's method starts from no tilt, from where it approaches the
solution from one side without overshooting; every iteration is a grouped sum
over all documents, held as counts per source and length.

Rates become whole copies from the longest length down, what rounding leaves
over being passed on to the next shorter length, so a source ends within about
one short document of its target.  Documents of equal length get equal copies or
one more, the latter drawn by a hash of their id.

Sums are of decimals, so they do not depend on the order of adding, and reruns
agree.  Only distinct lengths of a source meet in one task; they grow at most
with the square root of its words.

Defined results: null texts and texts without words have size 0, are taken as
they are and need no copies; rows without ``source`` form the last source; repeated
rows are documents of their own; an empty table gives no rows; other columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.storage import stored, table
from fieldspark.operators.keys import global_row_number

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
#: Most copies of a document.  With two, taking each once lies at the inflection of all rates,
#: from where Newton's method cannot overshoot.
MOST = 2
ITERATIONS = 100


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size) of every document; size is its number of words."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(WORD))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(lengths: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, source_size, target) from counts ``n`` per source and size.

    Sources in code-point order, null last, take the weights in turn.  Raising
    one common level per unit of weight shares out the excess of full sources.
    """
    sources = lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    turn = (F.col("place") - 1) % len(weights) + 1
    weighed = stored(global_row_number(sources, [F.col("source").asc_nulls_last()], "place").withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))), "sources")
    room = F.col("source_size") * MOST
    wanted = share * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        full = room <= F.col("weight") * level
        r = weighed.agg(F.sum(F.when(full, room)).alias("taken"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        raised = (wanted - (r.taken or 0)) / r.weight if r.weight else level
        if raised <= level:
            break
        level = raised
    return weighed.select("source", "source_size", F.least(room.cast("double"), F.col("weight") * level).alias("target"))


def tilts(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` per word that meets them: null where a source is
    taken twice as a whole."""
    size = F.col("size").cast("double")
    rate = MOST / (1 + F.exp(-F.col("tilt") * size))
    words = F.col("n") * size * rate
    slope = words * size * (1 - rate / MOST)
    full = F.col("target") >= F.col("source_size") * MOST

    def exact_sum(x: Column) -> Column:
        return F.sum(x.cast("decimal(38,6)")).cast("double")

    state = stored(targets.withColumn("tilt", F.when(~full, F.lit(0.0))), "tilts")
    for _ in range(ITERATIONS):
        sums = lengths.join(state, lengths["source"].eqNullSafe(state["source"])).where("tilt is not null").groupBy(
            state["source"], "source_size", "target", "tilt").agg(exact_sum(words).alias("words"), exact_sum(slope).alias("slope"))
        step = F.when(F.col("slope") > 0, (F.col("target") - F.col("words")) / F.col("slope")).otherwise(0.0)
        moved = stored(sums.select("source", "source_size", "target", (F.col("tilt") + step).alias("tilt"),
                                   F.abs(F.col("target") - F.col("words")).alias("off")), "tilts")
        state = moved.drop("off").unionByName(state.where("tilt is null"))
        if not (moved.agg(F.max("off")).first()[0] or 0) > 0.5:
            break
    return stored(state, "tilts")


def whole_copies(lengths: DataFrame, balanced: DataFrame) -> DataFrame:
    """Copies to take of all documents of one source and size together."""

    def rounded(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size", ascending=False)
        size, n = group["size"].to_numpy(), group["n"].to_numpy()
        tilt = group["tilt"].fillna(np.inf).to_numpy()
        with np.errstate(over="ignore", invalid="ignore"):
            rates = np.where(size > 0, MOST / (1 + np.exp(-tilt * size)), 1.0)
        copies, left = np.zeros(len(size), np.int64), float(group["target"].iloc[0] - (n * size * rates).sum())
        for i, (s, count, rate) in enumerate(zip(size.tolist(), n.tolist(), rates.tolist())):
            wanted = count * rate + (left / s if s else 0.0)
            copies[i] = min(max(round(wanted), 0), MOST * count)
            left = (wanted - int(copies[i])) * s
        return group.assign(copies=copies)[["source", "size", "n", "source_size", "target", "copies"]]

    joined = lengths.join(balanced, lengths["source"].eqNullSafe(balanced["source"])).select(
        lengths["source"], "size", "n", "source_size", "target", "tilt")
    return joined.groupBy("source").applyInPandas(
        rounded, "source string, size long, n long, source_size long, target double, copies long")


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) of every document."""
    sizes = stored(document_sizes(docs), "sizes")
    lengths = stored(sizes.groupBy("source", "size").agg(F.count("*").alias("n")), "lengths")
    balanced = tilts(lengths, source_targets(lengths, weights, share))
    copies = stored(whole_copies(lengths, balanced), "copies")
    drawn = F.xxhash64("doc_id")
    placed = global_row_number(sizes.withColumn("drawn", drawn), [
        F.col("source").asc_nulls_last(), F.col("size"), F.col("drawn"), F.col("doc_id")], "place")
    first = stored(placed.groupBy("source", "size").agg(F.min("place").alias("first")), "first")
    alike = copies.join(first, copies["source"].eqNullSafe(first["source"]) & (copies["size"] == first["size"])).select(
        copies["source"].alias("of"), copies["size"].alias("words"), "n", "source_size", "target", "copies", "first")
    one_more = F.col("place") - F.col("first") < F.col("copies") % F.col("n")
    return placed.join(alike, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("words"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.floor(F.col("copies") / F.col("n")) + one_more.cast("long")).alias("copies"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the ``documents`` table: how many words it takes of each document."""
    return mixed(table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
