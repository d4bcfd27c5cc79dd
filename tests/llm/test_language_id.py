"""Held-out accuracy of language identification and its odd cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldspark.llm.language_id import identify, learn, predicted_languages


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = predicted_languages(spark, sf001).join(truth, "doc_id").where(F.col("held_out") & F.col("lang").isNotNull())
    right, n = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_rows(spark):
    """Sentences made up for the test."""
    texts = {"en": "the cat and the dog with this thing", "de": "der hund und die katze mit dem ding",
             "xx": "zzyzx qwerq zzyzx vrrk"}
    rows = [(i, f"{t} {i}", lang) for i, (lang, t) in enumerate([*texts.items()] * 8)]
    rows += [(90, None, "en"), (91, "", "de"), (92, "12 !? 34", None), (None, "THE CAT AND THE DOG", None),
             (93, "the dog and the thing " * 30000, None), (1, rows[1][1], "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {(r.doc_id): r for r in identify(docs, learn(docs)).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2)] == ["en", "de", "xx"]
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3 and got[90].score == 0
    assert got[None].lang_pred == got[93].lang_pred == "en"
    assert all(0 <= r.score <= 1 for r in got.values())
    empty = docs.where("doc_id < 0")
    assert learn(empty) is None and identify(empty, None).count() == 0
    assert {r.lang_pred for r in identify(docs, None).collect()} == {"und"}
