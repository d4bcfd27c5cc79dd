"""Language identification in two steps: family first, then the language.

Texts are described by the relative frequencies of their byte trigrams (ASCII
letters in lower case), hashed into ``BUCKETS`` buckets.  One linear support
vector machine per family tells it from the others; within the family, one
machine for each pair of languages separates the close relatives, and the
language with the most won pairs (then the largest margin) is predicted.

The machines are fitted on a bounded sample: about ``SAMPLE_PER_LANGUAGE``
labelled texts of each language, chosen by a hash of ``doc_id``; languages
with fewer than ``MIN_TEXTS`` labelled texts are not learned.  Every document
is then predicted from its whole text alone.

Defined results: null texts and texts without a letter are ``und`` with score
0, and so is everything when no language could be learned; a null ``lang`` is
never learned from; repeated rows are predicted alike; an empty table gives no
rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.linear import fit_svm
from fieldspark.llm.storage import table
from fieldspark.llm.text_arrays import blocks, per_row

BUCKETS = 2048
SAMPLE_PER_LANGUAGE = 800
MIN_TEXTS = 3
UNKNOWN = "und"

#: Families by ISO 639-1 codes; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fo af fy lb yi",
    "romance": "fr es it pt ro ca gl oc rm",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "turkic": "tr az kk ky uz tt tk",
    "indo-aryan": "hi bn pa gu mr ne ur si",
    "dravidian": "ta te kn ml",
    "semitic": "ar he mt am",
    "malayic": "id ms jv su",
}
_FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def _trigrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that starts at each byte, and whether it lies in one row."""
    b = _LOWER[data]
    code = b * np.uint32(0x9E3779B1)
    code[:-1] += b[1:] * np.uint32(0x85EBCA77)
    code[:-2] += b[2:] * np.uint32(0xC2B2AE3D)
    whole = np.ones(len(data), bool)
    for back in (1, 2):
        last = at[1:] - back
        whole[last[last >= at[:-1]]] = False
    code ^= code >> np.uint32(15)
    return ((code * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 11)).astype(np.int64), whole


@dataclass
class LanguageModel:
    """Weights by trigram bucket (bias last) of each family and of each pair."""

    families: dict[str, list[str]]
    of_family: np.ndarray
    of_pair: dict[tuple[str, str], np.ndarray]

    def predict(self, data: np.ndarray, at: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and score of each row of a block."""
        code, whole = _trigrams(data, at)
        n = np.maximum(per_row(whole, at), 1)

        def margin(w: np.ndarray) -> np.ndarray:
            return per_row(np.where(whole, w[code], 0), at) / n + w[-1]

        names = list(self.families)
        by_family = np.stack([margin(w) for w in self.of_family])
        family = by_family.argmax(axis=0)
        score = by_family.max(axis=0)
        language = np.empty(len(n), object)
        for k, name in enumerate(names):
            rows, members = np.flatnonzero(family == k), self.families[name]
            if not len(rows):
                continue
            won = np.zeros((len(members), len(rows)))
            least = np.full((len(members), len(rows)), np.inf)
            for i, j in combinations(range(len(members)), 2):
                m = margin(self.of_pair[members[i], members[j]])[rows]
                won[i] += (m > 0) + 1e-3 * np.tanh(m)
                won[j] += (m <= 0) - 1e-3 * np.tanh(m)
                least[i], least[j] = np.minimum(least[i], m), np.minimum(least[j], -m)
            best = won.argmax(axis=0)
            language[rows] = np.array(members, object)[best]
            score[rows] = np.minimum(score[rows], least[best, np.arange(len(rows))])
        return list(language), 1 / (1 + np.exp(-2 * np.clip(score, -15, 15)))


def fit(x: np.ndarray, lang: np.ndarray) -> LanguageModel | None:
    """Fit the machines of both levels on trigram frequencies and languages."""
    if not len(x):
        return None
    scale = (1 / np.sqrt(x.mean(axis=0) + 1e-5)).astype(np.float32)
    x = x * scale

    def machine(rows: np.ndarray, sign: np.ndarray) -> np.ndarray:
        w = fit_svm(x[rows], sign.astype(np.float32))
        return np.append(w[:-1] * scale, w[-1]).astype(np.float64)

    families: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        families.setdefault(_FAMILY_OF.get(code, code), []).append(code)
    everything = np.arange(len(x))
    of_family = [machine(everything, np.where(np.isin(lang, members), 1, -1)) for members in families.values()]
    of_pair = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            rows = np.flatnonzero((lang == a) | (lang == b))
            of_pair[a, b] = machine(rows, np.where(lang[rows] == a, 1, -1))
    return LanguageModel(families, np.stack(of_family), of_pair)


def learn(labelled: DataFrame) -> LanguageModel | None:
    """Fit the model on a bounded sample of rows with doc_id, text and lang."""
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n"))
              .where(F.col("n") >= MIN_TEXTS).collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, SAMPLE_PER_LANGUAGE / n)])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.where(drawn < F.try_element_at(share, F.col("lang")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                total = np.zeros(BUCKETS)
                for _, _, data, at in blocks(row.column("text")):
                    code, whole = _trigrams(data, at)
                    total += np.bincount(code[whole], minlength=BUCKETS)
                x = (total / max(1, total.sum())).astype(np.float32)
                yield pa.RecordBatch.from_arrays([row.column("lang"), pa.array([x.tobytes()])], ["lang", "x"])

    rows = sample.select("lang", "text").mapInArrow(run, "lang string, x binary").toArrow()
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, BUCKETS)
    return fit(x, np.array(rows["lang"].to_pylist(), object))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # buckets x (families + pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score = [], []
            for first, end, data, at in blocks(batch.column("text")):
                found = shared.value.predict(data, at) if shared.value else ([UNKNOWN] * (end - first), np.zeros(end - first))
                lang += found[0]
                score.append(found[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("letters"), pa.array(lang, pa.string()),
                 pa.array(np.concatenate(score) if score else np.zeros(0))],
                ["doc_id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", letters.alias("letters"), "text").mapInArrow(
        run, "doc_id long, letters boolean, lang_pred string, score double")
    return rows.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document of the ``documents`` table.  A quarter of the
    documents, by a checksum of their id, is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = table(spark, sf_dir, "documents").select("doc_id", "lang", "text")
    model = learn(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
