"""Document quality from the text and from the site it came from.

A logistic classifier over the words and the look of a text gives each
document its own evidence.  Sites add theirs: the expected share of good
documents per host, and per path below it, from grouped sums over all
documents.  Sparse paths are shrunk toward their host and sparse hosts toward
the global share; how strongly follows from the spread between sites (method
of moments).  A document's score joins both by Bayes' rule, with its own
evidence left out of its site's.

The host is the host name of ``source`` where that is a URL, else ``source``
itself; the path is the first path segment of a URL, else ``lang``.

A document counts as good when it is labelled of good quality and not toxic.
The classifier is fitted on a bounded sample of about ``SAMPLE`` labelled
texts, chosen by a hash of ``doc_id``; everything else covers all documents.

Defined results: null and empty texts are scored by the classifier like any
text without words; rows without ``source`` or ``lang`` form a site or path of
their own; without labels of both kinds every score is the neutral 0.5 and all
is kept; repeated rows score alike and count twice for their site; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.storage import stored, table
from fieldspark.llm.text_arrays import blocks, per_row, word_hashes, words

SAMPLE = 8000
BITS = 17
LOOKS = 6
KEEP_FROM = 0.5
MIN_SIGMA = 4.0
STEPS = (0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98)

_IS_MARK = np.zeros(256, bool)
_IS_MARK[[ord(c) for c in "#*$%&|<>!"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EDGE = np.zeros(256, np.uint8)
_EDGE[[ord(c) for c in ".,;:!?\"'()[]|#*$%&<>"]] = 1


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, bucket) of every distinct word of each row, and the rows' looks:
    shares of marks, capitals, digits and distinct words, and word length."""
    plain = np.where(_EDGE[data] == 1, np.uint8(32), _LOWER[data])  # words without marks around them
    starts, ends = words(plain, at)
    first = np.searchsorted(starts, at)
    row = np.repeat(np.arange(len(at) - 1), np.diff(first))
    bucket = (word_hashes(plain, starts, ends) >> np.uint64(64 - BITS)).astype(np.int64)
    key = np.unique((row << BITS) | bucket)
    size, n = np.maximum(np.diff(at), 1), np.maximum(np.diff(first), 1)
    distinct = np.bincount(key >> BITS, minlength=len(size))
    capitals = (data >= 65) & (data <= 90)
    digits = (data >= 48) & (data <= 57)
    looks = np.stack([np.sqrt(per_row(_IS_MARK[data], at) / size), np.sqrt(per_row(capitals, at) / size),
                      np.sqrt(per_row(digits, at) / size), distinct / n, np.log1p(per_row(ends - starts, first) / n),
                      np.log1p(n) / 10], axis=1)
    return key >> BITS, key & ((1 << BITS) - 1), looks


@dataclass
class TextClassifier:
    """Weights by word bucket, and by how many steps of each look a text passes."""

    words: np.ndarray
    steps: np.ndarray  # looks x steps, ascending
    looks: np.ndarray  # looks, passed steps, then one bias

    def shape(self, looks: np.ndarray) -> np.ndarray:
        passed = (looks[:, :, None] > self.steps).reshape(len(looks), -1)
        return np.hstack([looks, passed, np.ones((len(looks), 1))])

    def log_odds(self, row: np.ndarray, bucket: np.ndarray, looks: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.words[bucket], len(looks)) + self.shape(looks) @ self.looks


def fit_text_classifier(row: np.ndarray, bucket: np.ndarray, looks: np.ndarray, good: np.ndarray,
                        rounds: int = 400) -> TextClassifier:
    """Logistic regression (AdaGrad on the whole sample) over the looks and the
    words whose share of good texts differs from the mean by ``MIN_SIGMA``."""
    size, share = 1 << BITS, good.mean()
    n = np.bincount(bucket, minlength=size)
    sigma = np.abs(np.bincount(bucket, good[row], size) - n * share) / np.sqrt(n * share * (1 - share) + 1e-9)
    telling = sigma[bucket] >= MIN_SIGMA
    row, bucket = row[telling], bucket[telling]
    net = TextClassifier(np.zeros(size), np.quantile(looks, STEPS, axis=0).T, np.zeros(LOOKS * (1 + len(STEPS)) + 1))
    x = net.shape(looks)
    weights = [net.words, net.looks]
    squares = [np.full(len(w), 1e-8) for w in weights]
    for _ in range(rounds):
        error = (1 / (1 + np.exp(-np.clip(net.log_odds(row, bucket, looks), -30, 30))) - good) / len(good)
        for w, s, g in zip(weights, squares, (np.bincount(bucket, error[row], size) + 1e-4 * net.words, x.T @ error)):
            s += g ** 2
            w -= 0.2 * g / np.sqrt(s)
    return net


def evidence(docs: DataFrame, net: TextClassifier | None, name: str = "evidence") -> DataFrame:
    """Replace ``text`` by the classifier's log-odds that the document is good."""
    shared = docs.sparkSession.sparkContext.broadcast(net)  # fixed size
    others = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            logit = [np.zeros(0)]
            for first, end, data, at in blocks(batch.column("text")):
                if net is None:
                    logit.append(np.zeros(end - first))
                    continue
                logit.append(net.log_odds(*features(data, at)))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in others], pa.array(np.clip(np.concatenate(logit), -8, 8))],
                [*[f.name for f in others], name])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in others], f"{name} double"])
    return docs.mapInArrow(run, schema)


def learn(docs: DataFrame, labels: DataFrame) -> TextClassifier | None:
    """Fit the text classifier on a bounded sample of the labelled documents."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    labels = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min(good.cast("int")).alias("good"))
    n = labels.count()
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    chosen = stored(labels.where(drawn < SAMPLE / max(1, n)), "chosen")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                text = one.column("text").fill_null("")
                data = np.frombuffer(text[0].as_py().encode(), np.uint8)
                _, bucket, looks = features(data, np.array([0, len(data)]))
                yield pa.RecordBatch.from_arrays(
                    [one.column("good"), pa.array([bucket.astype(np.int32).tobytes()]), pa.array([looks.tobytes()])],
                    ["good", "words", "looks"])

    rows = docs.join(F.broadcast(chosen), "doc_id").select("good", "text").mapInArrow(
        run, "good int, words binary, looks binary").toArrow()  # at most about SAMPLE rows on either side
    label = np.array(rows["good"].to_pylist(), float)
    if not 0 < label.sum() < len(label):
        return None
    listed = [np.frombuffer(b, np.int32) for b in rows["words"].to_pylist()]
    looks = np.frombuffer(b"".join(rows["looks"].to_pylist())).reshape(-1, LOOKS)
    return fit_text_classifier(np.repeat(np.arange(len(listed)), [len(b) for b in listed]),
                               np.concatenate(listed), looks, label)


def strength(sites: DataFrame, total: str, n: str, share: Column) -> float:
    """How many documents the prior of a level weighs, from the spread of the
    sites' shares around the prior's own ``share`` beyond what chance explains."""
    busy = sites.where(F.col(n) >= 2)
    row = busy.agg(F.sum(F.col(n) * (F.col(total) / F.col(n) - share) ** 2).alias("spread"), F.sum(n).alias("docs"),
                   F.sum(share * (1 - share)).alias("chance"), F.sum(F.col(n) * share * (1 - share)).alias("all_chance")).first()
    if not row["all_chance"] or row["all_chance"] <= 0:
        return 10.0
    between = row["spread"] - row["chance"]
    return float(np.clip(row["all_chance"] / between - 1 if between > 0 else 1000.0, 2.0, 1000.0))


def site_scores(rated: DataFrame) -> DataFrame:
    """Join text evidence with host and path posteriors.  ``rated`` has doc_id,
    host, path and evidence; adds host_share, path_share and score."""
    rated = rated.withColumn("good", 1 / (1 + F.exp(-F.col("evidence"))))
    paths = stored(rated.groupBy("host", "path").agg(F.sum("good").alias("path_good"), F.count("*").alias("path_n")), "paths")
    hosts = stored(paths.groupBy(F.col("host").alias("h")).agg(F.sum("path_good").alias("host_good"),
                                                               F.sum("path_n").alias("host_n")), "hosts")
    total = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    share = total[0] / total[1] if total[1] else 0.5
    sites = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        F.col("host").alias("h"), F.col("path").alias("p"), "path_good", "path_n", "host_good", "host_n"), "sites")
    by_host = strength(hosts, "host_good", "host_n", F.lit(share))
    by_path = strength(sites, "path_good", "path_n", F.col("host_good") / F.col("host_n"))
    own = F.col("good")
    host_share = (F.col("host_good") - own + by_host * share) / (F.col("host_n") - 1 + by_host)
    path_share = (F.col("path_good") - own + by_path * F.col("host_share")) / (F.col("path_n") - 1 + by_path)
    odds = F.col("evidence") + F.log(F.col("path_share") / (1 - F.col("path_share"))) - float(np.log(share / (1 - share)))
    joined = rated.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("p")))
    return (joined.withColumn("host_share", host_share).withColumn("path_share", path_share)
            .withColumn("score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", "host", "path", "evidence", "host_share", "path_share", "score"))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and verdict of every document."""
    url = F.col("source").rlike("^[A-Za-z][A-Za-z0-9+.-]*://")
    host = F.when(url, F.lower(F.regexp_extract("source", "^[^:]+://([^/?#]*)", 1))).otherwise(F.col("source"))
    path = F.when(url, F.regexp_extract("source", "^[^:]+://[^/?#]*/([^/?#]*)", 1)).otherwise(F.col("lang"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), host.alias("host"), path.alias("path"),
                       F.col("text").cast("string").alias("text"))
    rated = stored(evidence(docs, learn(docs, labels)), "evidence")
    return site_scores(rated).withColumn("kept", F.col("score") >= KEEP_FROM)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learned from ``labels``."""
    return classify(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
