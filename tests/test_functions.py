"""Column expressions: title case, composite keys, exact rounding, time."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from fieldspark.functions.decimal import rounded_quotient
from fieldspark.functions.text import extract_finding, split_sensor_key, title_case
from fieldspark.functions.time import calendar_parts, parse_minute_leniently, truncate_to_minute


def test_extract_finding_edge_cases(spark):
    df = spark.createDataFrame([("x: high-risk: y. z",), ("no colon",), ("Slugs: infestation deteced. Act now.",),
                                ("a: farmer's o'neil-x 3rd.b",), (None,)], "d string")
    got = [r.f for r in df.select(extract_finding(F.col("d")).alias("f")).collect()]
    assert got == ["High-Risk", "", "Infestation Deteced", "Farmer's O'neil-X 3rd", None]


def test_title_case_keeps_spaces(spark):
    df = spark.createDataFrame([("  tWO  words ",)], "d string")
    assert df.select(title_case(F.col("d")).alias("t")).first().t == "  Two  Words "


def test_split_sensor_key(spark):
    df = spark.createDataFrame([('""sensor_17_##**L3**""',), ('""sensor_7""',), ('"sensor_7_##**L7**""',),
                                ('"" sensor_9 _##** L2 **""',)], "s string")
    a, b = split_sensor_key(F.col("s"))
    assert [(r.a, r.b) for r in df.select(a.alias("a"), b.alias("b")).collect()] == [
        ("17", "L3"), ("7", ""), ("7", "L7"), ("9", "L2")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-999999, max_value=999999), min_size=1, max_size=7))
def test_rounded_quotient_matches_decimal(spark, values):
    df = spark.createDataFrame([(Decimal(v).scaleb(-2),) for v in values], "v decimal(10,2)")
    agg = df.agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    got = agg.select(rounded_quotient("s", "n", 2, 6, 22).alias("m6"),
                     rounded_quotient("s", "n", 2, 1, 22).alias("m1")).first()
    exact = sum(Decimal(v).scaleb(-2) for v in values) / Decimal(len(values))
    assert got.m6 == exact.quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    assert got.m1 == exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def test_rounded_quotient_near_ties(spark):
    """Means a millionth of the sum above, at and below a tie, for small and large groups."""
    rows = [((Decimal(odd * n).scaleb(-2) / 2).quantize(Decimal("0.000001")) + Decimal(off).scaleb(-6), n)
            for odd in (-1999, -1, 1, 301) for n in (1, 3, 7, 1000003, 9999999967) for off in (-1, 0, 1)]
    df = spark.createDataFrame([*rows, (None, 2), (Decimal(0), 0)], "s decimal(32,6), n long")
    got = {(r.s, r.n): r.m for r in df.select("s", "n", rounded_quotient("s", "n", 6, 2, 10).alias("m")).collect()}
    with localcontext() as exact:
        exact.prec = 60
        want = {(s, n): (s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) for s, n in rows}
    assert got == {**want, (None, 2): None, (Decimal(0), 0): None}


def test_minute_text_parsing_and_calendar(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/12/2023 2:30",), ("01/01/2023 00:00",), (None,)], "t string")
        ts = parse_minute_leniently(F.col("t"))
        parts = calendar_parts(ts)
        rows = df.select(ts.alias("ts"), truncate_to_minute(ts).alias("m"),
                         *[c.alias(n) for n, c in parts.items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].ts == dt.datetime(2023, 3, 12, 2, 30) and rows[0].m == rows[0].ts
    assert (rows[1].day_of_week, rows[1].week_of_year, rows[1].year) == (0, 52, 2023)
    assert rows[2].ts is None and rows[2].hour is None
