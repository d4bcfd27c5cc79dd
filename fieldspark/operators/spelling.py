"""The nearest accepted spelling of unknown values, by an index of deletions.

Two texts within ``k`` edits become equal when at most ``k`` characters are deleted
from each.  So accepted and unknown values meet in an equi-join on their
shortened forms, whatever the number of accepted values, and only those pairs
are measured exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shortened(text: Column, edits: int) -> Column:
    """The text and all that remains of it after deleting up to ``edits`` characters."""
    forms = F.array(text)
    for _ in range(edits):
        fewer = F.flatten(F.transform(forms, lambda t: F.transform(
            F.when(F.length(t) > 0, F.sequence(F.lit(1), F.length(t))).otherwise(F.array().cast("array<int>")),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        forms = F.array_distinct(F.concat(forms, fewer))
    return forms


def nearest_accepted(values: DataFrame, accepted: DataFrame, keys: list[str], edits: int = 2) -> DataFrame:
    """Add ``suggestion`` and ``edits`` to distinct rows of ``keys`` and ``value``.

    ``accepted`` has the same columns.  The suggestion is the accepted value of the
    same keys with the fewest edits (inserted, deleted or replaced characters),
    ignoring case, ties going to the first in binary order; both are NULL beyond
    ``edits``.
    """
    def indexed(df: DataFrame) -> DataFrame:
        return df.select(*keys, "value", F.explode(shortened(F.lower("value"), edits)).alias("form"))

    longest = accepted.agg(F.max(F.length("value")).alias("longest"))
    short = values.join(F.broadcast(longest)).where(F.length("value") <= F.col("longest") + edits)  # others are too far off
    known = indexed(accepted).withColumnRenamed("value", "suggestion")
    apart = F.levenshtein(F.lower("value"), F.lower("suggestion"))
    best = indexed(short).join(known, [*keys, "form"]).select(*keys, "value", "suggestion", apart.alias("edits")).where(
        F.col("edits") <= edits).groupBy(*keys, "value").agg(F.min(F.struct("edits", "suggestion")).alias("best"))
    return values.join(best, [*keys, "value"], "left").select(
        *values.columns, F.col("best.suggestion").alias("suggestion"), F.col("best.edits").alias("edits"))
