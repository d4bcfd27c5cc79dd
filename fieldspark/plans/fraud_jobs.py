"""Runnable payment fraud jobs.

Every job takes a session and the folder holding ``txn_raw.parquet`` and
returns a DataFrame.  The feature table and the boosted-tree model are built
once per input (identified by its files' sizes and modification times) and
stored under the shared folder; the scoring and metric jobs reuse them.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.operators import model as M
from fieldspark.operators.aggregates import monthly_distinct, value_counts, yearly_mean
from fieldspark.operators.cleaning import filter_year_range
from fieldspark.operators.duplicates import duplicate_key_rows, duplicate_rows, most_frequent_key
from fieldspark.operators.features import (BUSINESS_AGE_BINS, CREDIT_SCORE_BINS, PAYMENT_BINS,
                                           REPUTATION_BINS, USER_AGE_BINS, bin_column, code_book, label_encode)
from fieldspark.operators.joins import semi_join_singletons
from fieldspark.operators.profiling import (approx_count_distinct, count_distinct,
                                            distinct_value_counts, downcast_types, narrowed_types, null_counts,
                                            profile_table)
from fieldspark.plans import fraud
from fieldspark.session import job_folder, new_run_id
from fieldspark.sources.csv import scan_csv, write_csv
from fieldspark.sources.raw import TXN_SCHEMA, read_exported_payments, read_txn, table_path
from fieldspark.sources.tables import TableStore, materialize_table

FIRST_YEAR, LAST_YEAR = 2021, 2023


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_txn(spark, tables_dir)


# ------------------------------------------------------------------ audits

def txn_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile_table(_txns(spark, tables_dir))


def txn_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_counts(_txns(spark, tables_dir))


def txn_narrowed_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return narrowed_types(_txns(spark, tables_dir))


def txn_narrowed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payment table with every integer column but the row id in the
    narrowest type that holds it, stored by full refresh."""
    narrowed = downcast_types(_txns(spark, tables_dir), keep=("row_id",))
    return materialize_table(narrowed, payment_folder(spark, tables_dir), "txn_narrowed")


def txn_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows(_txns(spark, tables_dir), "row_id")


def txn_shared_id_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_key_rows(_txns(spark, tables_dir).select("row_id", "transaction_id"),
                              "transaction_id").select("row_id", "transaction_id", "id_rows")


def txn_singleton_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return semi_join_singletons(_txns(spark, tables_dir).select("row_id", "transaction_id"),
                                "transaction_id").select("row_id", "transaction_id")


def txn_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_distinct(_txns(spark, tables_dir), {"transaction_ids": "transaction_id", "users": "user_id"})


def approx_distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_count_distinct(_txns(spark, tables_dir),
                                 {"transaction_ids": "transaction_id", "users": "user_id"}, rsd=0.015)


def txn_most_repeated_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_frequent_key(_txns(spark, tables_dir), "transaction_id")


def txn_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_counts(_txns(spark, tables_dir), "country_code", "transactions")


# ---------------------------------------------------------- monthly activity

def _in_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _txns(spark, tables_dir).withColumn("_ts", fraud.lenient_time())
    return filter_year_range(txns, "_ts", FIRST_YEAR, LAST_YEAR)


def txn_monthly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_distinct(_in_years(spark, tables_dir), "_ts",
                            {"users": "user_id", "transaction_ids": "transaction_id"})


def avg_monthly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = monthly_distinct(_in_years(spark, tables_dir), "_ts", {"users": "user_id"})
    return yearly_mean(monthly, "users", "avg_monthly_users")


def avg_monthly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = monthly_distinct(_in_years(spark, tables_dir), "_ts", {"transaction_ids": "transaction_id"})
    return yearly_mean(monthly, "transaction_ids", "avg_monthly_transactions")


def approx_avg_monthly_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = monthly_distinct(_in_years(spark, tables_dir), "_ts", {"users": "user_id"}, approx_rsd=0.015)
    return yearly_mean(monthly, "users", "avg_monthly_users")


# ------------------------------------------------------------------ features

def txn_duplicate_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _txns(spark, tables_dir).select("row_id", "transaction_id", fraud.TIME_COLUMN)
    return fraud.duplicate_labels(txns).select("row_id", "dup_label")


def _binned(spark: SparkSession, tables_dir: str, spec) -> DataFrame:
    return bin_column(_txns(spark, tables_dir).select("row_id", spec.column), spec)


def bin_user_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _binned(spark, tables_dir, USER_AGE_BINS)


def bin_business_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _binned(spark, tables_dir, BUSINESS_AGE_BINS)


def bin_reputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _binned(spark, tables_dir, REPUTATION_BINS)


def bin_credit_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _binned(spark, tables_dir, CREDIT_SCORE_BINS)


def binned_column_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_value_counts(_txns(spark, tables_dir), [s.column for s in PAYMENT_BINS])


def txn_label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _txns(spark, tables_dir).select("row_id", *fraud.CATEGORICAL_COLUMNS)
    return label_encode(txns, fraud.CATEGORICAL_COLUMNS)


def txn_code_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which value each integer code of an encoded category stands for, and how
    many payments hold it."""
    return code_book(_txns(spark, tables_dir), fraud.CATEGORICAL_COLUMNS)


def fraud_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.feature_table(_txns(spark, tables_dir))


def txn_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.train_test_split(_txns(spark, tables_dir).select("row_id"))


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud.fraud_rate(_txns(spark, tables_dir), "merchant_category")


def fraud_rate_by_duplicate_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = _txns(spark, tables_dir).select("row_id", "transaction_id", fraud.TIME_COLUMN, "fraudulent_flag")
    return fraud.fraud_rate(fraud.duplicate_labels(txns), "dup_label")


def fraud_rate_by_credit_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    txns = bin_column(_txns(spark, tables_dir).select("user_credit_score", "fraudulent_flag"),
                      CREDIT_SCORE_BINS)
    return fraud.fraud_rate(txns, "credit_category")


# ------------------------------------------------------------------ CSV I/O

def new_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly exported payments, parsed from their CSV records."""
    return read_exported_payments(spark, tables_dir)


def txn_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the payments as headed CSV into a fresh folder under the
    shared folder, then load the export with the declared schema."""
    path = job_folder(spark, "txn_csv", new_run_id())
    write_csv(_txns(spark, tables_dir), path)
    return scan_csv(spark, path, TXN_SCHEMA)


# -------------------------------------------------------------------- model

_MODELS: dict[str, M.EarlyStoppedModel] = {}


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Identify an input by its files' paths, sizes and modification times, those in
    subfolders included."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(folder, True)
    parts = []
    while files.hasNext():
        status = files.next()
        parts.append(f"{status.getPath().toString()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.md5("|".join(sorted(parts)).encode()).hexdigest()[:16]


def payment_folder(spark: SparkSession, tables_dir: str, *settings) -> str:
    """The folder for what is derived from one state of the payment table with
    the given settings."""
    parts = [input_fingerprint(spark, table_path(tables_dir, "txn_raw")), *map(str, settings)]
    return job_folder(spark, "payments", hashlib.md5("|".join(parts).encode()).hexdigest()[:16])


def study_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the split and the payment time, built on first
    use and stored; training, scoring and counting all read it."""
    store = TableStore(spark, payment_folder(spark, tables_dir, fraud.feature_columns()))
    try:
        return store.read("features")
    except FileNotFoundError:
        features = fraud.feature_table(_txns(spark, tables_dir), extra=("paid_at",))
        return store.read("features", store.publish({"features": M.train_test_split(features)}))


def trained_model(spark: SparkSession, tables_dir: str, params: M.BoostParams = M.BoostParams(),
                  cutoff: str | None = None) -> M.EarlyStoppedModel:
    """The early-stopped fraud model for this input, trained on first use and
    stored; later calls (in this or another process) reuse it.

    It is fitted on the training split, or with ``cutoff`` on all payments
    before that time; in both cases the holdout rows only choose the round.
    """
    folder = payment_folder(spark, tables_dir, fraud.feature_columns(), params, cutoff)
    if folder in _MODELS:
        return _MODELS[folder]
    store = TableStore(spark, folder)
    try:
        meta = store.read("model").first()
        model = M.EarlyStoppedModel(
            M.BoostedTrees.load(spark, meta.model_path), meta.chosen_round,
            json.loads(meta.accuracy), json.loads(meta.features), json.loads(meta.fills))
    except FileNotFoundError:
        known = F.col("split") == "train" if cutoff is None else F.col("paid_at") < F.lit(cutoff).cast("timestamp_ntz")
        model = _train(study_table(spark, tables_dir).where(known), params, store)
    _MODELS[folder] = model
    return model


def _train(rows: DataFrame, params: M.BoostParams, store: TableStore) -> M.EarlyStoppedModel:
    holdout = M.holdout_flag()
    run_id = new_run_id()
    model_dir = os.path.join(store.root, "models", run_id)
    model = M.train_with_early_stopping(rows.where(~holdout), rows.where(holdout), fraud.model_features(),
                                        "fraudulent_flag", params, model_dir)
    meta = store.spark.createDataFrame(
        [(os.path.join(model_dir, "chosen"), model.chosen_round, json.dumps(model.accuracy),
          json.dumps(model.features), json.dumps(model.fills))],
        "model_path string, chosen_round int, accuracy string, features string, fills string")
    store.publish({"model": meta}, run_id)
    return model


def fraud_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.round_table(spark, trained_model(spark, tables_dir))


def fraud_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = trained_model(spark, tables_dir)
    return spark.createDataFrame(M.feature_importances(model), "feature string, importance double")


def fraud_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the test rows and store the predictions as a table."""
    test = study_table(spark, tables_dir).where(F.col("split") == "test")
    return materialize_table(M.predict(trained_model(spark, tables_dir), test),
                             payment_folder(spark, tables_dir), "predictions")


def score_payments(payments: DataFrame, codes: DataFrame, model: M.EarlyStoppedModel, id_col: str) -> DataFrame:
    """Fraud scores of payments that the model was not fitted on, their
    categories encoded by the code book of those that it was."""
    return M.predict(model, fraud.feature_table(payments, codes, id_col), id_col)


def fraud_score_new_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score newly exported payments with the stored model and store the scores."""
    scores = score_payments(new_payments(spark, tables_dir), txn_code_book(spark, tables_dir),
                            trained_model(spark, tables_dir), "record_no")
    return materialize_table(scores, payment_folder(spark, tables_dir), "new_payment_scores")


def fraud_backtest_monthly(spark: SparkSession, tables_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Fit the classifier on payments before ``cutoff`` and report per month how
    well it tells frauds apart among the later ones."""
    later = study_table(spark, tables_dir).where(F.col("paid_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    scores = M.predict(trained_model(spark, tables_dir, cutoff=cutoff), later)
    scored = scores.join(later.select("row_id", "year", "month", "fraudulent_flag"), "row_id")
    return M.grouped_auc(scored, ["year", "month"], "row_id", "fraudulent_flag", "fraud_probability")


def _labelled_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = _txns(spark, tables_dir).select("row_id", "fraudulent_flag")
    return fraud_predict(spark, tables_dir).join(labels, "row_id")


def fraud_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.accuracy(_labelled_predictions(spark, tables_dir), "fraudulent_flag", "prediction")


def fraud_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.classification_report(_labelled_predictions(spark, tables_dir), "fraudulent_flag", "prediction")


def fraud_analysis_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole study: audits, feature table, split, early-stopped model,
    test predictions and report, each stored.
    Returns the split sizes, the chosen round and the test accuracy."""
    txns = _txns(spark, tables_dir)
    store = TableStore(spark, job_folder(spark, "fraud-study", new_run_id()))
    audits = {
        "schema_profile": profile_table(txns),
        "null_counts": null_counts(txns),
        "duplicate_rows": duplicate_rows(txns, "row_id"),
        "distinct_counts": count_distinct(txns, {"transaction_ids": "transaction_id", "users": "user_id"}),
    }
    store.publish(audits)
    table = study_table(spark, tables_dir)
    model = trained_model(spark, tables_dir)
    run_id = store.publish({"predictions": M.predict(model, table.where(F.col("split") == "test"))})
    scored = store.read("predictions", run_id).join(txns.select("row_id", "fraudulent_flag"), "row_id")
    store.publish({"classification_report": M.classification_report(scored, "fraudulent_flag", "prediction")})
    sizes = table.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                      F.count_if(F.col("split") == "test").alias("test_rows")).first()
    acc = M.accuracy(scored, "fraudulent_flag", "prediction").first()
    return spark.createDataFrame(
        [(sizes.train_rows, sizes.test_rows, model.chosen_round, acc.accuracy)],
        "train_rows bigint, test_rows bigint, chosen_round int, accuracy double")
