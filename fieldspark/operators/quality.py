"""Declarative data-quality checks.

A rule binds a check (``unique``, ``not_null`` or ``accepted_values``) to a
table column with a severity.  Each table is scanned once for all of its
``not_null`` and ``accepted_values`` rules (one conditional aggregate);
each ``unique`` rule is a partial ``groupBy`` count.  Only the report, one
row per rule, reaches the driver.

``failures`` counts rows for ``not_null`` and distinct non-NULL offending
values for the other two rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = ("table_name string, column_name string, rule string, "
                 "severity string, failures bigint, status string")


@dataclass(frozen=True)
class Rule:
    table: str
    column: str
    rule: str  # "unique" | "not_null" | "accepted_values"
    severity: str  # "error" | "warn"
    values: tuple[str, ...] = field(default=())


class QualityCheckError(RuntimeError):
    """Raised after reporting when an error-severity check fails."""


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values that occur more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))


def check_accepted_values(df: DataFrame, col: str, values: tuple[str, ...]) -> DataFrame:
    """Non-NULL values outside the accepted list (exact), with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows")))


def _table_failures(df: DataFrame, rules: list[Rule]) -> list[DataFrame]:
    spark = df.sparkSession
    frames = []
    scan_rules = [r for r in rules if r.rule in ("not_null", "accepted_values")]
    if scan_rules:
        aggs = []
        for i, r in enumerate(scan_rules):
            c = F.col(r.column)
            if r.rule == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
            else:
                aggs.append(F.count_distinct(
                    F.when(c.isNotNull() & ~c.isin(list(r.values)), c)).alias(f"f{i}"))
        counts = df.agg(*aggs)
        meta = spark.createDataFrame(
            [(i, r.table, r.column, r.rule, r.severity) for i, r in enumerate(scan_rules)],
            "i int, table_name string, column_name string, rule string, severity string")
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(f"f{i}").cast("bigint").alias("failures"))
            for i in range(len(scan_rules))])).alias("s")).select("s.*")
        frames.append(stacked.join(F.broadcast(meta), "i").drop("i"))
    for r in rules:
        if r.rule == "unique":
            n = check_unique(df, r.column).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            frames.append(n.select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"),
                                   F.lit(r.rule).alias("rule"), F.lit(r.severity).alias("severity"),
                                   "failures"))
    return frames


def quality_report(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: table, column, rule, severity, failures, status
    (``'pass'`` when there are no failures, else the severity)."""
    frames = []
    for name, df in tables.items():
        mine = [r for r in rules if r.table == name]
        if mine:
            frames.extend(_table_failures(df, mine))
    report = reduce(lambda a, b: a.unionByName(b), frames)
    return report.select(
        "table_name", "column_name", "rule", "severity", "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity")).alias("status"))


def raise_on_errors(report_rows: list) -> None:
    """Fail the run when any error-severity rule has failures."""
    bad = [r for r in report_rows if r["status"] == "error"]
    if bad:
        names = ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}" for r in bad)
        raise QualityCheckError(f"{len(bad)} error-severity checks failed: {names}")


def accepted_value_violations(tables: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Each value outside its accepted list, with how many rows hold it."""
    frames = []
    for r in rules:
        if r.rule == "accepted_values" and r.table in tables:
            v = check_accepted_values(tables[r.table], r.column, r.values)
            frames.append(v.select(F.lit(r.table).alias("table_name"),
                                   F.lit(r.column).alias("column_name"),
                                   "value", F.col("rows").cast("bigint").alias("rows")))
    return reduce(lambda a, b: a.unionByName(b), frames)
