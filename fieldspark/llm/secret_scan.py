"""Secrets in texts: three rules, and a character network for what they miss.

The rules find assignments to a secret's name, access keys and long
hexadecimal strings.  Every other long string with letters and digits is a
candidate too.  A character convolutional network reads every candidate with
its context and gives it a calibrated probability.  What the rules find is
always reported; other candidates are when they reach a threshold that keeps
``RECALL`` of the held-out secrets.  The network is trained on findings that
the rules label: assigned values, access keys and hexadecimal strings of mixed
letters and digits are secrets; plain numbers and ordinary words are not.
Rules know few alphabets, so each secret is also shown re-spelled in another
one, and against it stand harmless names made of the corpus's words and
numbers, such as file names.  Training takes all distinct findings: each task
trains on its own, and Spark averages the tasks' weights after each round.
A fifth of the findings is held out; from all of these come the calibration and
the threshold.  Every candidate of every whole text is judged.

Spans are in characters, end exclusive; an assignment's span is the whole
match.  Defined results: null and empty texts have no spans; repeated rows are
scanned alike; without training examples only the rules report; an empty table
gives no rows; other columns are ignored.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.char_cnn import BODY, LEFT, RIGHT, CharCNN, Trainer, calibrate, flat, fresh, from_flat, windows
from fieldspark.llm.storage import stored, table

RECALL = 0.98
#: Rounds of training, and the steps that each takes at least on a batch of findings.
ROUNDS, STEPS = 4, 200
#: With fewer findings than this, every round goes over all of them; else each over its own part.
FEW = 20_000
KINDS = ["assign", "access", "hex", "other"]

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
LONG_WORD = re.compile(r"(?<!\w)[A-Za-z]{12,}(?!\w)")
_HAS_NAME = ("passw", "secret", "token", "api")

FINDINGS = "array<struct<kind string, begin int, end int, label int, before string, body string, after string>>"


def candidates(text: str) -> list[tuple]:
    """(kind, start, end, label, where the candidate string starts) of a text;
    label 1: a secret, 0: none, -1: not labelled; kind ``word`` only trains."""
    out = []
    low = text.lower()
    if any(name in low for name in _HAS_NAME):
        out += [("assign", m.start(), m.end(), 1, m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        out += [("access", m.start(), m.end(), 1, m.start()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    for m in HEX.finditer(text):
        mixed = not m[0].isdigit() and not m[0].isalpha()
        out.append(("hex", m.start(), m.end(), int(mixed), m.start()))
    taken = sorted((s, e) for _, s, e, _, _ in out)
    reach, k = 0, 0
    for m in LONG_STRING.finditer(text):
        while k < len(taken) and taken[k][0] < m.end():
            reach, k = max(reach, taken[k][1]), k + 1
        if reach <= m.start() and re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
            out.append(("other", m.start(), m.end(), -1, m.start()))
    word = LONG_WORD.search(text)
    if word:
        out.append(("word", word.start(), word.end(), 0, word.start()))
    return out


def findings(docs: DataFrame) -> DataFrame:
    """(doc_id, found) of every document, each finding with its context."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                found.append([{"kind": kind, "begin": s, "end": e, "label": label, "before": text[max(0, b - LEFT): b],
                               "body": text[b:e], "after": text[e: e + RIGHT]}
                              for kind, s, e, label, b in candidates(text)] if text else [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, type=_FOUND)], ["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, f"doc_id long, found {FINDINGS}")


_FOUND = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("label", pa.int32()),
                             ("before", pa.string()), ("body", pa.string()), ("after", pa.string())]))


#: Alphabets that keys are written in, beside hexadecimal digits.
ALPHABETS = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits + "-_",
             string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits]


def respelled(rng: random.Random) -> str:
    """A key like those found, in another alphabet."""
    letters = rng.choice(ALPHABETS)
    return "".join(rng.choice(letters) for _ in range(rng.randrange(16, BODY)))


def harmless_name(words: list[str], rng: random.Random) -> str:
    """A long string with letters and digits that is no secret: pieces of
    ordinary words and a number, as in file names and identifiers."""
    mark, style = rng.choice(["-", "_", "/", ""]), rng.choice([str.lower, str.title, str.upper])
    parts = [rng.choice(["", "v", "p"]) + str(rng.choice([rng.randrange(10), rng.randrange(1000), rng.randrange(1990, 2040), rng.randrange(20000101, 20401231)]))]
    while len(mark.join(parts)) < 16:
        word, size = rng.choice(words), rng.randrange(3, 11)
        first = rng.randrange(max(1, len(word) - size))
        parts.insert(rng.randrange(len(parts) + 1), style(word[first: first + size]))
    return mark.join(parts)


def examples(batch: pa.RecordBatch, aside: bool, rng: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Snippets and labels of a batch of findings, each with a made one beside it."""
    rows = batch.to_pylist()
    plain = [r for r in rows if r["label"] == 0]
    words = [r["body"] for r in plain if r["body"].isalpha()]
    x, y = [], []
    for r in rows:
        bodies = [r["body"]]
        if r["label"] == 1:
            bodies.append(respelled(rng))
        elif words:
            bodies.append(harmless_name(words, rng))
        for body in bodies:
            # What the rules miss has no telling name before it, but ordinary text.
            near = rng.choice(plain) if plain and (aside or body is not r["body"]) else r
            x.append(windows(near["before"], body, near["after"])[:1])
            y.append(float(r["label"]))
    return np.concatenate(x), np.array(y)


def trained_once(rows: DataFrame, net: CharCNN, share: float, seed: int) -> tuple[CharCNN, int]:
    """Each task goes on training on its own findings, and the tasks' weights are
    averaged by their findings; also how many these were.  ``share``: of secrets."""
    shared = rows.sparkSession.sparkContext.broadcast(flat(net))  # fixed size, see char_cnn

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, seen = Trainer(from_flat(shared.value.copy()), seed), random.Random(seed), 0
        for batch in batches:
            if batch.num_rows:
                x, y = examples(batch, False, rng)
                own.fit(x, y, np.where(y == 1, 0.5 / share, 0.5 / (1 - share)), STEPS)
                seen += batch.num_rows
        if seen:
            weights = flat(own.net)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights * seen),
                                              pa.array(np.full(len(weights), seen, np.int64))], ["place", "value", "n"])

    mean = rows.mapInArrow(run, "place int, value double, n long").groupBy("place").agg(
        (F.sum("value") / F.sum("n")).alias("value"), F.sum("n").alias("n")).orderBy("place").toArrow()
    return from_flat(mean["value"].to_numpy().copy()), mean["n"][0].as_py()


def held_out_logits(rows: DataFrame, net: CharCNN) -> pa.Table:
    """(label, step, n): how many held-out snippets have a logit in each step of 1/64."""
    shared = rows.sparkSession.sparkContext.broadcast(net)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = random.Random(0)
        for batch in batches:
            if batch.num_rows:
                x, y = examples(batch, True, rng)
                step = np.floor(64 * np.clip(shared.value.logits(x), -40, 40)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(y), pa.array(step)], ["label", "step"])

    return rows.mapInArrow(run, "label double, step int").groupBy("label", "step").agg(F.count("*").alias("n")).orderBy("step", "label").toArrow()


def learn(found: DataFrame) -> CharCNN | None:
    """Train the network on all distinct labelled findings but a fifth, which
    calibrates it and sets its threshold."""
    order = F.xxhash64("body")
    one = stored(found.select(F.explode("found").alias("f")).where("f.label >= 0").groupBy(
        F.col("f.label").alias("label"), F.substring("f.body", 1, BODY).alias("body")).agg(
        F.min(F.struct("f.before", "f.after")).alias("near")).select(
        "label", "body", "near.*", (F.pmod(order, F.lit(5)) == 4).alias("aside"),
        F.pmod(F.shiftright(order, 20), F.lit(ROUNDS)).alias("part")).sortWithinPartitions(order, "label"), "examples")
    counts = {(r["label"], r["aside"]): r["n"] for r in one.groupBy("label", "aside").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 4:
        return None
    net, seen, fitted = fresh(), 0, counts[0, False] + counts[1, False]
    for k in range(ROUNDS):
        part = F.lit(True) if fitted < FEW else F.col("part") == k
        net, n = trained_once(one.where(~F.col("aside") & part), net, counts[1, False] / fitted, k)
        seen = n if fitted < FEW else seen + n
    held = held_out_logits(one.where("aside"), net)
    calibrate(net, held["step"].to_numpy() / 64, held["label"].to_numpy(), held["n"].to_numpy().astype(float), RECALL)
    net.learned_from = seen + counts[0, True] + counts[1, True]
    return net


def scanned(found: DataFrame, net: CharCNN | None) -> DataFrame:
    """(doc_id, spans): the rules' spans and the candidates that the network
    reports, each with the network's probability (null without a network)."""
    shared = found.sparkSession.sparkContext.broadcast(net)  # fixed size, see char_cnn
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()),
                               ("probability", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            spans = []
            for row in batch.column("found").to_pylist():
                row = [f for f in row if f["kind"] in KINDS]
                taken = []
                for f, p in zip(row, judged(net, row)):
                    if f["kind"] != "other" or (net and p >= net.threshold):
                        taken.append({"kind": f["kind"], "begin": f["begin"], "end": f["end"], "probability": p})
                taken.sort(key=lambda f: (f["begin"], KINDS.index(f["kind"])))
                spans.append(taken)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, type=kind)], ["doc_id", "spans"])

    return found.mapInArrow(run, "doc_id long, spans array<struct<kind string, begin int, end int, probability double>>")


def judged(net: CharCNN | None, found: list[dict]) -> list[float | None]:
    """The network's probability for each finding of a text: the highest over
    the pieces of a long one."""
    if net is None:
        return [None] * len(found)
    out: list[float] = []
    for i in range(0, len(found), 1024):  # bounds the memory for texts full of candidates
        pieces = [windows(f["before"], f["body"], f["after"]) for f in found[i: i + 1024]]
        first = np.cumsum([0, *map(len, pieces[:-1])])
        out += np.maximum.reduceat(net.probability(np.concatenate(pieces)), first).tolist()
    return out


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) with all secrets of every whole text."""
    found = stored(findings(docs), "findings")
    return scanned(found, learn(found))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of the ``documents`` table: counts by rule, a digest of the rules'
    spans, and all spans as text."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan(table(spark, sf_dir, "documents")).select(
        "doc_id", *[count(kind) for kind in KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "other")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"), F.array_max("spans.probability").alias("max_probability"))
