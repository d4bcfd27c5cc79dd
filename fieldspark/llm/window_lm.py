"""Masked pseudo-likelihood of documents under a bidirectional window network.

Each word of a text is predicted from the two words before and the two after
it; the sum of the log-probabilities scores the text.  The network's vocabulary
holds the most frequent words of the corpus and 64 classes by length and last
letter for all other words.  Of those, the probability is that of the class in
its context times the word's share of its class, from a table of all words of
the corpus that Spark counts.  The part of this table that makes up most of the
texts is of bounded size and goes to every task; the rest, which grows with the
corpus, is joined.

The network (one hidden layer, softmax output) is trained in numpy on every
text of the corpus.  Each task continues training from the common weights on
its own texts, and Spark averages the tasks' weights, weighted by their words.
A first round over an eighth of the texts gives a common starting point for
the second, over the others.  What reaches the driver is one set of weights,
whatever the size of the corpus.

Defined results: null and white-space-only texts have no words and a score of
zero; repeated rows score alike; an empty table gives no rows; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.storage import stored, table
from fieldspark.llm.text_arrays import blocks, per_row, word_hashes, words

FREQUENT, CLASSES, HIDDEN = 192, 64, 24
VOCABULARY = FREQUENT + CLASSES
OFFSETS = (-2, -1, 1, 2)
BATCH = 1024
#: Words that make up at least this share of the corpus go to every task: a million at most.
COMMON_SHARE = 2.0 ** -20
#: Shapes of the weights: a table for each place in the window, hidden bias, output, output bias.
SHAPES = ((len(OFFSETS), VOCABULARY + 1, HIDDEN), (HIDDEN,), (HIDDEN, VOCABULARY), (VOCABULARY,))
_SIZES = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES)])
#: Where the table of each place in the window starts, in rows of all of them.
_TABLES = np.arange(len(OFFSETS))[:, None] * (VOCABULARY + 1)
#: Counts that a task holds before it adds up those of equal words.
HELD_COUNTS = 1_000_000


def unpack(weights: np.ndarray) -> list[np.ndarray]:
    """Views of a flat weight vector in their shapes."""
    return [weights[a:b].reshape(s) for a, b, s in zip(_SIZES[:-1], _SIZES[1:], SHAPES)]


def hashed_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every word of a block, and the offsets of its rows in words."""
    starts, ends = words(data, at)
    classes = FREQUENT + 16 * np.minimum((ends - starts) // 4, 3) + (data[ends - 1] & 15 if len(ends) else 0)
    return word_hashes(data, starts, ends).view(np.int64), classes.astype(np.int64), np.searchsorted(starts, at)


def places(table: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(h), np.int64), np.zeros(len(h), bool)
    place = np.minimum(np.searchsorted(table, h), len(table) - 1)
    return place, table[place] == h


def token_ids(h: np.ndarray, classes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Token of every word: its place among the frequent ones, or its class."""
    place, there = places(frequent, h)
    return np.where(there, place, classes)


def contexts(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Tokens at each offset around every word; beyond the text's ends, a mark."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = np.full((len(OFFSETS), len(ids)), VOCABULARY)
    for k, offset in enumerate(OFFSETS):
        here = slice(max(0, -offset), len(ids) - max(0, offset))
        there = slice(max(0, offset), len(ids) - max(0, -offset))
        out[k, here] = np.where(row[here] == row[there], ids[there], VOCABULARY)
    return out


def _forward(parts: list[np.ndarray], around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tables, bias, out, out_bias = parts
    hidden = np.tanh(bias + sum(t[c] for t, c in zip(tables, around)))
    logits = hidden @ out
    logits += out_bias
    if (np.abs(out).sum(axis=0) + np.abs(out_bias)).max() > 60:  # else no exponential can overflow
        logits -= logits.max(axis=1, keepdims=True)
    return hidden, logits


def log_likelihood(weights: np.ndarray, ids: np.ndarray, around: np.ndarray) -> np.ndarray:
    """Log-probability of each token given the tokens around it."""
    parts, out = unpack(weights), np.empty(len(ids), np.float32)
    for i in range(0, len(ids), BATCH):
        _, logits = _forward(parts, around[:, i: i + BATCH])
        own = logits[np.arange(len(logits)), ids[i: i + BATCH]]
        out[i: i + BATCH] = own - np.log(np.exp(logits, out=logits).sum(axis=1))
    return out


def train_on(weights: np.ndarray, squares: np.ndarray, ids: np.ndarray, around: np.ndarray, rate: float = 0.1) -> None:
    """One pass of AdaGrad over the words of a block, in place."""
    parts = unpack(weights)
    gradient = np.empty_like(weights)
    grads = unpack(gradient)
    for i in range(0, len(ids), BATCH):
        near, own = around[:, i: i + BATCH], ids[i: i + BATCH]
        hidden, logits = _forward(parts, near)
        error = np.exp(logits, out=logits)
        error *= 1 / (len(own) * error.sum(axis=1, keepdims=True))
        error[np.arange(len(own)), own] -= 1 / len(own)
        grads[2][:] = hidden.T @ error
        grads[3][:] = error.sum(axis=0)
        back = (error @ parts[2].T) * (1 - hidden * hidden)
        grads[1][:] = back.sum(axis=0)
        entry = (near + _TABLES).astype(np.int16).ravel()  # numpy sorts 16-bit numbers by radix
        order = np.argsort(entry, kind="stable")
        entry = entry[order]
        start = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1]]))
        grads[0][:] = 0
        grads[0].reshape(-1, HIDDEN)[entry[start]] = np.add.reduceat(back[order % len(own)], start, axis=0)
        squares += gradient * gradient
        weights -= rate * gradient / (np.sqrt(squares) + 1e-6)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, class, n): how often each word occurs in all texts, by its hash."""

    def added_up(held: list[tuple]) -> pa.RecordBatch:
        word, classes, n = [np.concatenate(c) for c in zip(*held)]
        order = np.argsort(word)
        start = np.flatnonzero(np.concatenate([[True], np.diff(word[order]) != 0]))
        return pa.RecordBatch.from_arrays([pa.array(word[order[start]]), pa.array(classes[order[start]]),
                                           pa.array(np.add.reduceat(n[order], start))], ["word", "class", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, _, data, at in blocks(batch.column(0)):
                h, classes, _ = hashed_words(data, at)
                word, first, n = np.unique(h, return_index=True, return_counts=True)
                held.append((word, classes[first], n))
                size += len(word)
                if size > HELD_COUNTS:
                    yield added_up(held)
                    held, size = [], 0
        if size:
            yield added_up(held)

    counted = docs.select("text").mapInArrow(run, "word long, class long, n long")
    return stored(counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "words")


def frequent_words(counts: DataFrame) -> np.ndarray:
    """Sorted hashes of the most frequent words."""
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    return np.sort(np.array([r["word"] for r in top], np.int64))


def trained(docs: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """Weights after both training rounds; ``docs`` has doc_id and text."""
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.1, _SIZES[-1]).astype(np.float32)
    first_round = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(8)) == 0
    for part in (docs.where(first_round), docs.where(~first_round)):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, seen = shared.value.copy(), np.full(_SIZES[-1], 1e-4, np.float32), 0
            for batch in batches:
                for _, _, data, at in blocks(batch.column(0)):
                    h, classes, first = hashed_words(data, at)
                    ids = token_ids(h, classes, frequent)
                    train_on(own, squares, ids, contexts(ids, first))
                    seen += len(ids)
            if seen:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own), dtype=np.int32)), pa.array(own.astype(float) * seen),
                     pa.array(np.full(len(own), seen, np.int64))], ["place", "value", "n"])

        mean = part.select("text").mapInArrow(run, "place int, value double, n long").groupBy("place").agg(
            (F.sum("value") / F.sum("n")).alias("value")).toArrow()
        weights = weights.copy()
        weights[mean["place"].to_numpy()] = mean["value"].to_numpy().astype(np.float32)
    return weights


def scored(docs: DataFrame, counts: DataFrame, frequent: np.ndarray, weights: np.ndarray) -> DataFrame:
    """(doc_id, n_words, log_likelihood) of every whole text."""
    others = counts.where(~F.col("word").isin(frequent.tolist()))
    totals = np.ones(VOCABULARY)  # a frequent word has its token to itself
    for r in others.groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[r["class"]] = r["n"]
    least = COMMON_SHARE * (counts.agg(F.sum("n")).first()[0] or 0)
    common = others.where(F.col("n") >= least).select("word", "n").orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(  # bounded by COMMON_SHARE
        (frequent, weights, np.log(totals), common["word"].to_numpy(), np.log(common["n"].to_numpy())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, weights, log_totals, common, log_counts = shared.value
        for batch in batches:
            n, total, rare, rare_at = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
            for _, _, data, at in blocks(batch.column("text")):
                h, classes, first = hashed_words(data, at)
                ids = token_ids(h, classes, frequent)
                value = log_likelihood(weights, ids, contexts(ids, first)) - log_totals[ids]
                other = np.flatnonzero(ids >= FREQUENT)
                place, there = places(common, h[other])
                value[other[there]] += log_counts[place[there]]
                left = other[~there]
                n.append(np.diff(first))
                total.append(per_row(value, first))
                rare.append(h[left])
                rare_at.append(rare_at[-1][-1] + np.searchsorted(left, first[1:]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(np.concatenate(n)), pa.array(np.concatenate(total)),
                 pa.ListArray.from_arrays(pa.array(np.concatenate(rare_at).astype(np.int32)), pa.array(np.concatenate(rare)))],
                ["row", "doc_id", "n_words", "known", "rare"])

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_words long, known double, rare array<long>"), "scores")
    rest = rows.select("row", F.explode("rare").alias("word")).join(others.where(F.col("n") < least), "word").groupBy("row").agg(
        F.sum(F.log("n")).alias("rest"))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_words", (F.col("known") + F.coalesce("rest", F.lit(0.0))).alias("log_likelihood"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on the documents and score each of them."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = word_counts(docs)
    frequent = frequent_words(counts)
    return scored(docs, counts, frequent, trained(docs, frequent))


def likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document of the ``documents`` table, in sum and per word."""
    return score_documents(table(spark, sf_dir, "documents")).withColumn(
        "mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
