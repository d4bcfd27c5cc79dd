"""Accuracy on labels that training did not see, shrinkage, and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldspark.llm.site_quality import classify, site_scores, strength
from fieldspark.llm.storage import table


def test_accuracy_on_unseen_labels(spark, sf001):
    big = sf001.replace("sf0.01", "sf0.1")
    labels = table(spark, big, "labels")
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    got = classify(table(spark, big, "documents"), labels.where(~unseen)).join(labels.where(unseen), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    kept, dropped = got.agg(F.avg(F.when(good, F.col("kept").cast("int"))),
                            F.avg(F.when(~good, (~F.col("kept")).cast("int")))).first()
    assert kept > 0.97 and dropped > 0.8, (kept, dropped)


def test_sparse_sites_lean_on_their_priors(spark):
    rows = [(i, "bad.example", "a", -3.0) for i in range(200)] + [(900 + i, "good.example", "a", 3.0) for i in range(200)]
    rows += [(500, "bad.example", "new", 0.0), (501, "good.example", "new", 0.0), (502, "lone.example", None, 0.0),
             (503, None, None, 0.0)]
    got = {r.doc_id: r for r in site_scores(spark.createDataFrame(rows, "doc_id long, host string, path string, evidence double")).collect()}
    assert len(got) == len(rows)
    assert got[500].score < 0.3 < got[502].score < 0.7 < got[501].score
    assert abs(got[503].score - 0.5) < 0.05


def test_equal_paths_lean_on_their_host(spark):
    """Hosts of 10 and 90 % good documents, all of whose paths are alike."""
    rows = [(h, f"p{p}", 2.0 if h == "bad" else 18.0, 20) for h in ("bad", "good") for p in range(30)]
    paths = spark.createDataFrame(rows, "host string, path string, good double, n long")
    hosts = F.when(F.col("host") == "bad", 0.1).otherwise(0.9)
    assert strength(paths, "good", "n", hosts) == 1000.0
    assert strength(paths, "good", "n", F.lit(0.5)) == 2.0  # seen from the global share, paths differ widely


def test_odd_rows(spark):
    """Texts and addresses made up for the test."""
    rows = [(1, "a good text", "en", "https://Site.example/blog/1"), (2, None, None, None), (None, "", "en", "src1"),
            (1, "a good text", "en", "https://Site.example/blog/1"), (3, "word " * 50000, "en", "http://x.example")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, 1, 0), (3, 0, None), (None, 1, 0), (9, None, 1), (3, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    got = classify(docs, labels).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    assert {(r.host, r.path) for r in got if r.doc_id in (1, 3)} == {("site.example", "blog"), ("x.example", "")}
    assert {r.score for r in classify(docs, labels.where("quality = 7")).collect()} == {0.5}
    assert classify(docs.where("doc_id > 5"), labels).count() == 0
