"""Feature engineering: bins, indicator columns and label encoding.

Bins are half-open ``[low, high)`` intervals; anything outside every bin
(or NULL, or NaN) gets NULL.  MLlib's ``Bucketizer`` includes the top edge
and raises beyond it, so bins are plain ``CASE WHEN`` expressions.
Label codes come from distributed dictionaries rather than
``StringIndexer``, which collects every distinct value to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldspark.operators.keys import global_row_number
from fieldspark.session import job_folder, new_run_id
from fieldspark.sources.tables import stored


@dataclass(frozen=True)
class BinSpec:
    column: str
    out: str
    edges: tuple  # n + 1 ascending edges
    labels: tuple  # n labels

    def expression(self) -> Column:
        c = F.col(self.column)
        expr = None
        for lo, hi, label in zip(self.edges[:-1], self.edges[1:], self.labels):
            cond = (c >= F.lit(lo)) & (c < F.lit(hi))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        valid = c.isNotNull() & ~F.isnan(c.cast("double"))
        return F.when(valid, expr)


# Payer age: ten-year bands from 10 to 90.
USER_AGE_BINS = BinSpec("user_age", "age_group", tuple(range(10, 100, 10)),
                        tuple(f"Age_Group {k}" for k in range(1, 9)))
# Merchant business age: five-year bands from 0 to 25.
BUSINESS_AGE_BINS = BinSpec("merchant_business_age", "biz_age_group", tuple(range(0, 30, 5)),
                            tuple(f"Group_biz {k}" for k in range(1, 6)))
# Merchant reputation: half-point bands from 1.0 to 24.5 (band k starts at 0.5k + 0.5).
REPUTATION_BINS = BinSpec("merchant_reputation_score", "merch_rep_score",
                          tuple(0.5 * k + 0.5 for k in range(1, 49)),
                          tuple(f"reputation_group {k}" for k in range(1, 48)))
# Payer credit score categories.
CREDIT_SCORE_BINS = BinSpec("user_credit_score", "credit_category", (300, 550, 650, 750, 900),
                            ("Poor", "Average", "Good", "Excellent"))

PAYMENT_BINS = (USER_AGE_BINS, BUSINESS_AGE_BINS, REPUTATION_BINS, CREDIT_SCORE_BINS)


def bin_column(df: DataFrame, spec: BinSpec) -> DataFrame:
    """Add the band label of ``spec.column`` as ``spec.out``."""
    return df.withColumn(spec.out, spec.expression())


def one_hot_encode(df: DataFrame, levels: dict[str, tuple]) -> DataFrame:
    """Replace each column with one 0/1 column per level, named
    ``<column>_<level>``; no level is dropped and NULL gives all zeros."""
    out = []
    for c in df.columns:
        if c in levels:
            out += [F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(f"{c}_{v}") for v in levels[c]]
        else:
            out.append(F.col(c))
    return df.select(out)


def code_book(df: DataFrame, cols: list[str]) -> DataFrame:
    """The integer code of every distinct value of the listed columns.

    One row per column and value: ``column_name``, ``code``, ``value`` and
    ``rows``, the number of rows holding it.  Codes run from 0 in binary string
    order, and NULL comes last, so its code is the number of distinct non-NULL
    values.  All columns come from one scan: they are unpivoted into (column,
    value) pairs, counted map-side first, and numbered in one distributed sort.
    """
    pairs = (df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in cols])).alias("_p"))
             .groupBy("_p.column_name", "_p.value").agg(F.count(F.lit(1)).alias("rows")))
    numbered = global_row_number(stored(pairs), [F.col("column_name"), F.col("value").asc_nulls_last()], "_n")
    first = numbered.groupBy("column_name").agg(F.min("_n").alias("_first"))
    return numbered.join(first, "column_name").select(
        "column_name", (F.col("_n") - F.col("_first")).cast("int").alias("code"), "value", "rows")


def label_encode(df: DataFrame, cols: list[str], codes: DataFrame | None = None,
                 suffix: str = "_encoded") -> DataFrame:
    """Replace each column with ``<column>_encoded``, its value's code.

    ``codes`` is a :func:`code_book`, by default that of ``df`` itself.  NULL,
    and a value that the book lacks, get the number of the column's non-NULL
    values.  Each column's codes are written apart, so Spark broadcasts the
    small ones and shuffles for a large one (free text).
    """
    codes = stored(code_book(df, cols) if codes is None else codes)
    known = codes.where(F.col("value").isNotNull())
    sizes = {r.column_name: r.n for r in known.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    folder = job_folder(df.sparkSession, "intermediate", new_run_id())
    known.select("column_name", "value", "code").write.partitionBy("column_name").parquet(folder)
    out = df
    for c in cols:
        code = F.lit(0)
        if c in sizes:
            book = df.sparkSession.read.schema("value string, code int").parquet(f"{folder}/column_name={c}")
            out = out.join(book.select(F.col("value").alias(f"_value_{c}"), F.col("code").alias(f"_code_{c}")),
                           F.col(c) == F.col(f"_value_{c}"), "left").drop(f"_value_{c}")
            code = F.coalesce(F.col(f"_code_{c}"), F.lit(sizes[c]))
        out = out.withColumn(f"{c}{suffix}", code.cast("int")).drop(f"_code_{c}")
    return out.select(*[f"{c}{suffix}" if c in cols else c for c in df.columns])
