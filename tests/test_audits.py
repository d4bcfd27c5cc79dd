"""Payment audits, rates and the country stream on a small made-up payment table."""

from __future__ import annotations

import os

import pytest

from fieldspark.plans import fraud_jobs
from fieldspark.sources.raw import TXN_SCHEMA
from fieldspark.streaming.jobs import country_counts_stream
from helpers import rows_of

COLUMNS = ("row_id", "transaction_id", "transaction_date_and_time", "user_id", "user_age", "merchant_reputation_score",
           "user_credit_score", "country_code", "fraudulent_flag")
PAYMENTS = [
    (1, 70, "2021-01-05 10:00:00", 1, 30, 1.5, 300, "GH", 0),
    (2, 70, "2021-01-04 10:00:00", 1, 30, float("nan"), 310, "GH", 1),
    (3, 71, "2021-01-31 23:59:59", 2, None, None, 600, None, 0),
    (4, 72, "2021-03-01 00:00:00", 2, 41, 2.0, 900, "KE", 1),
    (5, 73, "2020-12-31 23:59:59", 3, 41, 2.0, None, "KE ", 0),
    (6, None, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def payments(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("payments"))
    empty = dict.fromkeys(TXN_SCHEMA.names)
    rows = [tuple({**empty, **dict(zip(COLUMNS, row))}.values()) for row in PAYMENTS]
    spark.createDataFrame(rows, TXN_SCHEMA).repartition(2).write.parquet(os.path.join(folder, "txn_raw.parquet"))
    return folder


def test_schema_profile_lists_every_column(spark, payments):
    got = fraud_jobs.txn_schema_profile(spark, payments).orderBy("position").collect()
    assert [r.column_name for r in got] == TXN_SCHEMA.names
    assert tuple(got[0]) == ("row_id", 1, "bigint", 6) and {r.row_count for r in got} == {6}


def test_null_counts_take_nan_as_missing(spark, payments):
    got = {r.column_name: r.missing for r in fraud_jobs.txn_null_counts(spark, payments).collect()}
    want = {"row_id": 0, "transaction_id": 1, "transaction_date_and_time": 1, "user_id": 1, "user_age": 2,
            "merchant_reputation_score": 3, "user_credit_score": 2, "country_code": 2, "fraudulent_flag": 1}
    assert got == {name: want.get(name, 6) for name in TXN_SCHEMA.names}


def test_approximate_counts_are_exact_on_few_values(spark, payments):
    assert tuple(fraud_jobs.approx_distinct_ids(spark, payments).first()) == (4.0, 3.0)
    # January has two users, March one; 2020 is outside the years reported.
    assert rows_of(fraud_jobs.approx_avg_monthly_users(spark, payments)) == [(2021, 1.5)]


def test_binned_column_values_skip_missing_values(spark, payments):
    assert rows_of(fraud_jobs.binned_column_values(spark, payments).select("column_name", "value", "rows")) == [
        ("merchant_reputation_score", 1.5, 1), ("merchant_reputation_score", 2.0, 2),
        ("user_age", 30.0, 2), ("user_age", 41.0, 2),
        ("user_credit_score", 300.0, 1), ("user_credit_score", 310.0, 1), ("user_credit_score", 600.0, 1),
        ("user_credit_score", 900.0, 1)]


def test_fraud_rates_by_group(spark, payments):
    by_label = fraud_jobs.fraud_rate_by_duplicate_label(spark, payments)
    # A payment without an id always counts as a first occurrence.
    assert {r.dup_label: (r["rows"], r.frauds, r.fraud_rate) for r in by_label.collect()} == {
        "1Dup": (2, 1, 0.5), "2Dup": (1, 0, 0.0), "NonDup": (3, 1, 1 / 3)}
    by_credit = fraud_jobs.fraud_rate_by_credit_category(spark, payments)
    assert {r.credit_category: (r["rows"], r.frauds, r.fraud_rate) for r in by_credit.collect()} == {
        "Poor": (2, 1, 0.5), "Average": (1, 0, 0.0), None: (3, 1, 1 / 3)}


def test_country_stream_counts_every_stored_text(spark, payments):
    assert rows_of(country_counts_stream(spark, payments).select("country_code", "transactions")) == [
        ("GH", 2), ("KE", 1), ("KE ", 1)]


def test_study_reports_split_round_and_accuracy(spark, data_root, monkeypatch):
    """The whole study on the smallest table, with a few boosting rounds."""
    folder = os.path.join(data_root, "sf0.001")
    few = fraud_jobs.M.BoostParams(max_rounds=3)
    model = fraud_jobs.trained_model(spark, folder, few)
    monkeypatch.setattr(fraud_jobs, "trained_model", lambda *_: model)
    got = fraud_jobs.fraud_analysis_run(spark, folder).first()
    split = {r.split: r["count"] for r in fraud_jobs.txn_train_test_split(spark, folder).groupBy("split").count().collect()}
    assert (got.train_rows, got.test_rows) == (split["train"], split["test"])
    assert got.chosen_round == model.chosen_round <= 3
    assert got.accuracy == fraud_jobs.fraud_accuracy(spark, folder).first().accuracy > 0.9


def test_changes_in_subfolders_count_as_new_input(spark, scratch):
    rows = spark.range(6).selectExpr("id", "id % 2 as month")
    rows.write.partitionBy("month").parquet(f"{scratch}/t")
    before = fraud_jobs.input_fingerprint(spark, f"{scratch}/t")
    assert before == fraud_jobs.input_fingerprint(spark, f"{scratch}/t")
    rows.where("month = 1").write.mode("append").partitionBy("month").parquet(f"{scratch}/t")
    assert before != fraud_jobs.input_fingerprint(spark, f"{scratch}/t")
