"""Fraud operators on small hand-built payment records (made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldspark.functions.time import parse_iso_leniently
from fieldspark.operators.features import CREDIT_SCORE_BINS, REPUTATION_BINS, bin_column, code_book, label_encode, one_hot_encode
from fieldspark.plans import fraud
from fieldspark.sources.raw import TXN_SCHEMA


def _labelled(spark, rows):
    df = spark.createDataFrame(rows, "row_id bigint, transaction_id bigint, transaction_date_and_time string")
    return {r.row_id: r.dup_label for r in fraud.duplicate_labels(df).collect()}


def test_duplicate_labels_in_time_order(spark):
    rows = [(1, 7, "2023-01-02 00:00:00"), (2, 7, "2023-01-01 00:00:00"), (3, 8, "2023-01-01 00:00:00"),
            (4, None, None), (5, None, "2023-01-01 00:00:00"), (6, 7, None), (7, 7, "2023-01-01 00:00:00")]
    assert _labelled(spark, rows) == {2: "1Dup", 7: "2Dup", 1: "3Dup", 6: "4Dup", 3: "NonDup", 4: "1Dup", 5: "1Dup"}


def test_hot_id_is_numbered_without_gaps(spark):
    rows = [(i, 1 if i % 3 else i, f"2023-01-{1 + i % 28:02d} 00:00:00") for i in range(300)]
    shared = sorted((t, i) for i, key, t in rows if key == 1)
    expected = {i: f"{k}Dup" for k, (_, i) in enumerate(shared, start=1)}
    assert _labelled(spark, rows) == {i: expected.get(i, "NonDup") for i, _, _ in rows}


def test_unreadable_payment_time_fails_even_where_the_id_is_unique(spark):
    with pytest.raises(Exception, match="is no time"):
        _labelled(spark, [(1, 7, "yesterday")])


def test_bins_exclude_top_edge(spark):
    df = spark.createDataFrame([(299,), (300,), (550,), (899,), (900,), (None,)], "user_credit_score int")
    got = [r.credit_category for r in bin_column(df, CREDIT_SCORE_BINS).collect()]
    assert got == [None, "Poor", "Average", "Excellent", None, None]
    rep = spark.createDataFrame([(0.99,), (1.0,), (1.49,), (24.0,), (24.5,), (float("nan"),)], "merchant_reputation_score double")
    got = [r.merch_rep_score for r in bin_column(rep, REPUTATION_BINS).collect()]
    assert got == [None, "reputation_group 1", "reputation_group 1", "reputation_group 47", None, None]


def test_label_encode_binary_order_and_null(spark):
    df = spark.createDataFrame([(1, "b"), (2, "b"), (3, "a"), (4, "C"), (5, None), (6, "C ")], "row_id int, c string")
    got = {r.row_id: r.c_encoded for r in label_encode(df, ["c"]).collect()}
    assert got == {1: 3, 2: 3, 3: 2, 4: 0, 5: 4, 6: 1}


def test_one_hot_null_gives_zeros(spark):
    df = spark.createDataFrame([("x",), (None,)], "g string")
    rows = one_hot_encode(df, {"g": ("x", "y")}).collect()
    assert [tuple(r) for r in rows] == [(1, 0), (0, 0)]


def test_feature_table_indicators_sum_to_one(spark, sf001):
    table = fraud.feature_table(spark.read.parquet(f"{sf001}/txn_raw.parquet"))
    age_cols = [c for c in table.columns if c.startswith("age_group_")]
    assert len(age_cols) == 8
    sums = table.select((sum(F.col(c) for c in age_cols)).alias("s"), "user_age").where(
        "user_age >= 10 AND user_age < 90").agg(F.min("s"), F.max("s")).first()
    assert tuple(sums) == (1, 1)
    assert "row_id" in table.columns and "transaction_id" not in table.columns


def test_late_occurrences_stay_distinct_in_features(spark):
    """Seven records of one payment id: each keeps its own occurrence number."""
    values = {f.name: None for f in TXN_SCHEMA.fields}
    rows = [tuple({**values, "row_id": i, "transaction_id": 5 if i < 7 else 9,
                   "transaction_date_and_time": f"2023-01-0{i + 1} 00:00:00"}.values()) for i in range(8)]
    table = fraud.feature_table(spark.createDataFrame(rows, TXN_SCHEMA))
    assert {r.row_id: r.dup_occurrence for r in table.collect()} == {**{i: i + 1 for i in range(7)}, 7: 0}


def test_feature_table_of_one_full_partition_uses_all_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    payments = spark.range(0, 100 * cores, 1, 1).select(*[
        (F.col("id") if f.name in ("row_id", "transaction_id") else F.lit(None)).cast(f.dataType).alias(f.name) for f in TXN_SCHEMA])
    table = fraud.feature_table(payments)
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * cores and len(sizes) == cores and max(sizes) <= 200


def test_lenient_times_do_not_depend_on_the_session_zone(spark):
    """02:30 on this day does not exist in New York, but is a fine zoneless time."""
    df = spark.createDataFrame([("2023-03-12 02:30:00",), ("2023-13-12 02:30:00",), ("x",), (None,)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(parse_iso_leniently(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2023-03-12 02:30:00", None, None, None]


def test_codes_of_a_fitted_book_serve_new_values(spark):
    known = spark.createDataFrame([("b",), ("a",), (None,), ("b",)], "c string")
    book = code_book(known, ["c"])
    assert {(r.value, r.code, r["rows"]) for r in book.collect()} == {("a", 0, 1), ("b", 1, 2), (None, 2, 1)}
    new = spark.createDataFrame([(1, "b"), (2, "z"), (3, None)], "row_id int, c string")
    assert {r.row_id: r.c_encoded for r in label_encode(new, ["c"], book).collect()} == {1: 1, 2: 2, 3: 2}


RECORD_SCHEMA = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DoubleType()),
                              T.StructField("s", T.StringType())])
