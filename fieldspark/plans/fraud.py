"""Payment fraud study: duplicate labels, bands, encodings and the
model-ready feature table.

Payment records carry a non-unique ``transaction_id``; each record is
labelled ``NonDup`` or as the k-th occurrence (``<k>Dup``) of its id in
time order.  Four numeric columns are banded, the bands and the duplicate
label become indicator columns, the categorical columns get integer codes,
and six identifying columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldspark.functions.time import parse_iso_leniently
from fieldspark.operators.cleaning import fail_where, select_by_type
from fieldspark.operators.duplicates import number_occurrences
from fieldspark.operators.features import PAYMENT_BINS, bin_column, code_book, label_encode, one_hot_encode
from fieldspark.operators.model import spread
from fieldspark.sources.raw import TXN_SCHEMA

TIME_COLUMN = "transaction_date_and_time"
IDENTIFYING_COLUMNS = ["transaction_id", TIME_COLUMN, "user_id", "merchant_id", "ip_address",
                       "user_email_domain"]
# Every text column that does not identify a payment is a category.
CATEGORICAL_COLUMNS = [c for c in select_by_type(TXN_SCHEMA) if c not in IDENTIFYING_COLUMNS]
# Duplicate labels that get indicator columns.  Later occurrences are told
# apart by the numeric column dup_occurrence, so the schema stays fixed.
DUP_LEVELS = ("1Dup", "2Dup", "3Dup", "4Dup", "NonDup")


def lenient_time(col: str = TIME_COLUMN) -> F.Column:
    """Payment time, NULL when the text does not parse."""
    return parse_iso_leniently(F.col(col))


def with_time(txns: DataFrame, out: str = "paid_at") -> DataFrame:
    """Add the payment time; a non-NULL text that is no time fails the job."""
    text = F.col(TIME_COLUMN)
    misfit = text.isNotNull() & lenient_time().isNull()
    return fail_where(txns, {f"{TIME_COLUMN} is no time": (misfit, text)}).withColumn(out, lenient_time())


def duplicate_labels(txns: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Number each record within its transaction id in time order (NULL times
    last, ties by ``id_col``).

    Adds ``dup_occurrence`` (0 where no other record has the id, 1 where the id
    is NULL) and ``dup_label``, its text form.  Only the ids and times of
    records with a shared id are sorted; the numbers are joined back by record.
    """
    timed = with_time(txns, "_ts")
    numbered = number_occurrences(timed.select(id_col, "transaction_id", "_ts"), id_col, "transaction_id",
                                  [F.col("_ts").asc_nulls_last(), F.col(id_col).asc()], "_occurrence")
    occurrence = F.when(F.col("transaction_id").isNull(), 1).otherwise(F.coalesce("_occurrence", F.lit(0)))
    label = F.when(F.col("dup_occurrence") == 0, "NonDup").otherwise(
        F.concat(F.col("dup_occurrence").cast("string"), F.lit("Dup")))
    return (timed.join(numbered, id_col, "left").withColumn("dup_occurrence", occurrence)
            .withColumn("dup_label", label).select(*txns.columns, "dup_occurrence", "dup_label"))


def add_bins(txns: DataFrame) -> DataFrame:
    """Add the four band columns."""
    for spec in PAYMENT_BINS:
        txns = bin_column(txns, spec)
    return txns


def feature_columns(id_col: str = "row_id") -> list[str]:
    """The feature table's columns in order: the id, the payment columns that
    do not identify it, calendar parts, duplicates, and indicators."""
    kept = [f.name for f in TXN_SCHEMA.fields if f.name not in ("row_id", *IDENTIFYING_COLUMNS)]
    return [id_col, *[f"{c}_encoded" if c in CATEGORICAL_COLUMNS else c for c in kept],
            "year", "month", "dup_occurrence",
            *[f"{spec.out}_{label}" for spec in PAYMENT_BINS for label in spec.labels],
            *[f"dup_label_{label}" for label in DUP_LEVELS]]


def feature_table(txns: DataFrame, codes: DataFrame | None = None, id_col: str = "row_id",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """The model-ready payment table over all years.

    ``codes`` is the code book of the categories, by default that of these
    payments.  ``extra`` may name ``paid_at``, the payment time.  Payments are dealt
    out to all cores first: a file with one row group would keep one of them busy.
    """
    ts = F.col("paid_at")
    codes = code_book(txns, CATEGORICAL_COLUMNS) if codes is None else codes
    dated = with_time(add_bins(spread(duplicate_labels(txns, id_col)))).withColumns({"year": F.year(ts), "month": F.month(ts)})
    levels = {**{spec.out: spec.labels for spec in PAYMENT_BINS}, "dup_label": DUP_LEVELS}
    encoded = label_encode(one_hot_encode(dated.drop(*IDENTIFYING_COLUMNS), levels), CATEGORICAL_COLUMNS, codes)
    return encoded.select(*feature_columns(id_col), *extra)


def model_features(label: str = "fraudulent_flag") -> list[str]:
    """Every feature-table column except the id and the label."""
    return [c for c in feature_columns()[1:] if c != label]


def fraud_rate(df: DataFrame, by: str, flag: str = "fraudulent_flag") -> DataFrame:
    """Rows, fraudulent rows and their share per group (NULL is a group)."""
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"),
                               F.count_if(F.col(flag) == 1).alias("frauds"))
              .withColumn("fraud_rate", F.col("frauds") / F.col("rows")))
