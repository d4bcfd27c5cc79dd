"""Personal data in texts, by rules and by labelers that vote.

Four rules find e-mail addresses, IP addresses, payment cards and phone numbers
with a country code; what they find is always reported.  Looser patterns
propose, in the rest of the text, further numbers, written-out mail addresses,
names of persons and street addresses, which need judgement:

* three labelers vote for or against every candidate: its form (regular
  expressions and check digits), gazetteers (top-level domains, calling and area
  codes, card issuers, given names, words for streets), and the words around it;
* expectation-maximisation over the counts of all vote patterns estimates how
  reliable each labeler is, without any labelled text;
* a logistic classifier over the candidates' features learns from the labels
  so estimated and decides about the loose candidates.

Votes and features have few values, so the candidates of the whole corpus are
counted by pattern in Spark, and only that small table reaches the driver.
Everything on the texts runs in DataFrame functions.

Spans are in characters, end exclusive; those of different kinds may overlap.
Defined results: null texts count as
empty; repeated rows are reported each; without candidates nothing is added; an
empty table gives no rows; other columns are ignored.  Masked texts hold U+FFFD
in place of the noncharacters U+FDD0 to U+FDD8, which serve as marks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldspark.llm.expressions import let
from fieldspark.llm.linear import fit_logistic
from fieldspark.llm.storage import stored, table

#: Patterns in the order in which equal starts are listed.  ``\\G`` (the end of
#: the last match) or the look-behind starts a match only where a run of
#: characters starts, which keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"(?<![0-9+(./-])\(?[0-9]{2,4}\)?(?:[ ./-]{1,2}[0-9]{2,5}){2,5}+(?![0-9])",
    "address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[](?:dot|DOT)[)\]]) ?[A-Za-z0-9-]++)++",
    "street": r"(?<![\p{L}0-9.])(?:[0-9]{1,5} \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+|\p{Lu}\p{Ll}{3,}+ [0-9]{1,4}+(?![\p{L}0-9.]))",
    "name": r"(?<!\p{L})\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}+(?!\p{L})",
}
BASE = ["email", "ip", "card", "phone"]
#: A cheap test that a text may hold the pattern at all.
HINTS = {"email": "@", "phone": "+", "address": r"(?i)at[)\]]", "street": r"[0-9] \p{Lu}|\p{Ll} [0-9]", "name": r"\p{Ll} \p{Lu}"}
#: The order in which kinds are marked in a text: a phone number may hold a card's digits, a street a name.
ORDER = ["email", "ip", "phone", "card", "number", "address", "street", "name"]
#: Characters that stand for a found span of each kind, and one that fills it up to its length.
MARKS, FILL = {kind: chr(0xFDD0 + i) for i, kind in enumerate(ORDER)}, "\uFDD8"

TOP_DOMAINS = "com org net edu gov info io de fr es uk it nl eu ch at be pl se us ca au jp cn in br".split()
CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 52 55 61 62 63 64 65 81 82 86 90 91".split()
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = """Adam Alexander Alice Amy Ana Andrea Andreas Andrew Anna Anne Antoine Antonio Barbara Ben Birgit Brian Camille Carlos Carmen
Catherine Charles Charlotte Chloe Christian Christine Claire Claudia Daniel David Diego Elena Elizabeth Emily Emma Eric Eva Felix Fernando
Francisco Frank George Hannah Hans Heike Helen Henry Isabel Jack James Jan Jane Javier Jean Jennifer Jessica Joan John Jonas Jorge Jose
Joseph Juan Julia Julie Karen Karin Katharina Kevin Klaus Laura Lea Linda Lisa Louis Lucas Lucia Luis Manuel Margaret Maria Marie Mark
Martin Mary Matthew Max Michael Miguel Monika Nicolas Nina Oliver Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Rachel
Ralf Richard Robert Rosa Sabine Sandra Sarah Sebastian Simon Sofia Sophie Stefan Stephen Susan Susanne Thomas Tim Uwe Victor William""".split()
#: How many surnames end.
SURNAME_ENDS = r"(?:son|sen|mann|berg|stein|bauer|meyer|meier|smith|ford|field|ley|ton|ner|ver|ez|eau|ault|ard|ski|ova?)$"
#: Words for streets; German ones end a word.
STREETS = r"(?i)\b(?:street|road|avenue|lane|drive|court|square|boulevard|terrace|rue|calle|avenida|plaza)\b|(?:stra(?:ß|ss)e|weg|gasse|platz|allee) "
#: Articles and prepositions, which start sentences but are no part of a name.
SMALL_WORDS = r"\b(?:The|This|That|And|Of|In|At|By|To|As|An|For|Der|Die|Das|Und|Les|Des|Une|Que|Los|Las|Una|Con)\b"
#: Words near personal data, and before other things, in English, German, French and Spanish.
PERSONAL_WORDS = {
    "number": r"(?i)\b(?:call|phone|tel|telephone|mobile|fax|mail|email|contact|card|visa|ssn|born|telefon|handy|anruf|kontakt|appel|courriel|llame|correo|tarjeta)\b",
    "name": r"(?i)\b(?:name|named|mr|mrs|ms|dr|dear|regards|signed|contact|born|herr|frau|monsieur|madame|señor|señora|llamo|heiße|appelle)\b",
    "street": r"(?i)\b(?:address|lives?|lived|moved|home|deliver|adresse|wohnt|wohnhaft|habite|domicile|dirección|vive|domicilio)\b",
}
OTHER_WORDS = r"(?i)(?:version|isbn|issn|page|chapter|section|figure|table|ratio|score|build|token|hash|licen[sc]e|company|university|kapitel|seite|[=#])"
CONTEXT = 40

VOTES = ["form", "gazetteer", "context"]


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def valid(kind: str, hit: Column) -> Column:
    """Whether a match of a pattern passes its check."""
    if kind == "ip":
        part = F.split(hit, "[.]")
        return F.forall(part, lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            part, lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255")
    if kind == "card":
        return F.length(_digits(hit)).between(12, 19) & F.call_function("luhn_check", _digits(hit))
    if kind == "phone":
        return F.length(_digits(hit)).between(9, 15)
    if kind == "number":
        return F.length(_digits(hit)).between(7, 15)
    if kind == "name":  # not one word over and over
        return F.size(F.array_distinct(F.split(hit, " "))) == F.size(F.split(hit, " "))
    return F.lit(True)


def votes(kind: str, hit: Column, before: Column, after: Column) -> dict[str, Column]:
    """The labelers' votes on a match: 1 personal, -1 not, 0 no opinion."""
    def vote(yes: Column) -> Column:
        return F.when(yes, 1).otherwise(-1)

    digits = _digits(hit)
    form = {
        # Area codes in parentheses or after a zero; dates and fractions; other groups may be anything.
        "number": F.when(hit.rlike(r"^(?:\(|0[1-9])"), 1).when(hit.rlike(r"/|^[0-9]{4}[.-][0-9]{2}[.-][0-9]{2}"), -1).otherwise(0),
        "address": vote(hit.rlike(r"[.)\]] ?[A-Za-z]{2,6}$")),
        "street": F.when(hit.rlike(SMALL_WORDS) | hit.rlike(r"\b(?:19|20)[0-9]{2}\b|[0-9]{5}"), -1).when(hit.rlike("^[0-9]"), 1).otherwise(0),
        "name": F.when(hit.rlike(SMALL_WORDS), -1).when(hit.rlike(SURNAME_ENDS), 1).otherwise(0),
    }.get(kind, vote(valid(kind, hit)))
    gazetteer = {
        "email": vote(F.lower(F.substring_index(hit, ".", -1)).isin(TOP_DOMAINS)),
        "address": vote(F.lower(F.regexp_extract(hit, "([A-Za-z]+)$", 1)).isin(TOP_DOMAINS)),
        "ip": vote(~hit.rlike(r"^(?:0+|10|127|192\.168|255)\.")),
        "card": vote(digits.rlike("^(?:3[47]|4|5[1-5]|6)")),
        "phone": vote(F.regexp_extract(hit, r"^\+([0-9]{1,3})", 1).rlike(f"^(?:{'|'.join(CALLING_CODES)})")),
        # Numbering plans: a trunk zero tells a phone number; ten digits may be one with a North American area code.
        "number": F.when(digits.rlike("^0[1-9][0-9]{7,10}$"), 1).when(digits.rlike("^[2-9][0-8][0-9]{8}$"), 0).otherwise(-1),
        "street": vote(hit.rlike(STREETS)),
        "name": vote(F.substring_index(hit, " ", 1).isin(GIVEN_NAMES)),
    }[kind]
    near = F.concat_ws(" ", before, after)
    return {"form": form, "gazetteer": gazetteer, "context": F.when(
        near.rlike(PERSONAL_WORDS.get(kind, PERSONAL_WORDS["number"])), 1).when(before.rlike(OTHER_WORDS), -1).otherwise(0)}


def features(kind: str, hit: Column, before: Column, after: Column) -> dict[str, Column]:
    """What the final classifier sees: few values each."""
    return {**votes(kind, hit, before, after), "digits": F.least(F.length(_digits(hit)), F.lit(20)),
            "grouped": hit.rlike(r"[0-9][ ()./-]+[0-9]").cast("int")}


FEATURES = [*VOTES, "digits", "grouped"]


def _matches(text: Column, kind: str, body: Callable[[Column, Column], Column]) -> Column:
    """``body`` applied to the texts between matches and the matches of a pattern."""
    pattern = PATTERNS[kind]
    return let(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits")),
               lambda s: body(s["gaps"], s["hits"]))


def _may_hold(text: Column, kind: str) -> Column:
    hint = HINTS.get(kind, "[0-9]")
    return F.contains(text, F.lit(hint)) if len(hint) == 1 else text.rlike(hint)


def _marked(text: Column, kind: str, personal: Callable[[Column, Column, Column], Column]) -> Column:
    """The text with the personal ones among a pattern's matches replaced by marks of
    the same length; ``personal`` gets the gaps, the matches and a match's place."""
    def joined(gaps: Column, hits: Column) -> Column:
        return F.array_join(F.transform(gaps, lambda g, i: F.when(i >= F.size(hits), g).otherwise(F.concat(g, F.when(
            personal(gaps, hits, i), F.rpad(F.lit(MARKS[kind]), F.length(hits[i]), F.lit(FILL))).otherwise(hits[i])))), "")
    return F.when(_may_hold(text, kind), _matches(text, kind, joined)).otherwise(text)


def without_rules(docs: DataFrame, name: str) -> DataFrame:
    """Mark what the rules find in the text column ``name``."""
    marks = "".join(MARKS.values()) + FILL
    text = F.col(name)
    docs = docs.withColumn(name, F.when(text.rlike(f"[{marks}]"), F.translate(text, marks, "\uFFFD" * len(marks))).otherwise(text))
    for kind in ORDER[:len(BASE)]:
        docs = docs.withColumn(name, _marked(text, kind, lambda gaps, hits, i, kind=kind: valid(kind, hits[i])))
    return docs


def candidates(docs: DataFrame) -> DataFrame:
    """One row for each match (and one for each text without any): row_id, doc_id,
    kind, start, end, valid and the features."""
    def listed(kind: str) -> Column:
        def rows(gaps: Column, hits: Column) -> Column:
            return F.transform(hits, lambda h, i: F.struct(
                F.lit(list(PATTERNS).index(kind)).alias("kind"), i.alias("nth"), F.length(gaps[i]).alias("gap"),
                h.alias("hit"), F.right(gaps[i], F.lit(CONTEXT)).alias("before"), F.left(gaps[i + 1], F.lit(CONTEXT)).alias("after")))
        text = F.col("text" if kind in BASE else "rest")
        return F.when(_may_hold(text, kind), _matches(text, kind, rows))

    empty = "array<struct<kind int, nth int, gap int, hit string, before string, after string>>"
    rows = without_rules(docs.select("doc_id", "text", F.col("text").alias("rest"), F.monotonically_increasing_id().alias("row_id")), "rest")
    flat = rows.select("doc_id", "row_id", F.explode_outer(F.concat(*[
        F.coalesce(listed(kind), F.array().cast(empty)) for kind in PATTERNS])).alias("c")).select("doc_id", "row_id", "c.*")

    def pick(name: str, of: Callable) -> Column:
        column = None
        for i, kind in enumerate(PATTERNS):
            value = of(kind)
            column = F.when(F.col("kind") == i, value) if column is None else column.when(F.col("kind") == i, value)
        return column.alias(name)

    own = {kind: features(kind, F.col("hit"), F.col("before"), F.col("after")) for kind in PATTERNS}
    parts = [pick(name, lambda kind, n=name: own[kind][n]) for name in FEATURES]
    marked = stored(flat.select("doc_id", "row_id", "kind", "nth", "gap", F.length("hit").alias("size"),
                                pick("valid", lambda kind: valid(kind, F.col("hit"))), *parts), "candidates")
    so_far = Window.partitionBy("row_id", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    return marked.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("size")).drop("nth", "gap", "size")


def estimated_labels(kinds: np.ndarray, votes_cast: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that the candidates of each vote pattern are personal, by
    expectation-maximisation over the labelers' reliabilities and the kinds'
    shares.  A labeler may abstain, and is taken to be right more often than not."""
    p = 1 / (1 + np.exp(0.5 - 1.5 * votes_cast.sum(axis=1)))
    for _ in range(rounds):
        log_odds = np.zeros(len(p))
        for kind in set(kinds):
            own = kinds == kind
            share = (n[own] @ p[own] + 1) / (n[own].sum() + 2)
            log_odds[own] = np.log(share / (1 - share))
        right = np.clip(reliabilities(votes_cast, p, n), 0.55, 0.99)
        log_odds += votes_cast @ np.log(right / (1 - right))
        p = 1 / (1 + np.exp(-np.clip(log_odds, -20, 20)))
    return p


def reliabilities(votes_cast: np.ndarray, label: np.ndarray, n: np.ndarray) -> list[float]:
    """The share of each labeler's votes that agree with the estimated labels."""
    return [float((n * np.where(v > 0, label, 1 - label))[v != 0].sum() / max(n[v != 0].sum(), 1)) for v in votes_cast.T]


@dataclass
class SpanClassifier:
    """Weights of a candidate's (feature, value) pairs, and a bias."""

    weights: dict[tuple[str, int], float] = field(default_factory=dict)
    bias: float = -1.0

    def accepts(self, value: Callable[[str], Column]) -> Column:
        """Whether a candidate is personal; ``value`` gives its features."""
        total = F.lit(self.bias)
        for (name, wanted), weight in self.weights.items():
            total = total + F.when(value(name) == wanted, weight).otherwise(0.0)
        return total > 0


def learn(found: DataFrame) -> SpanClassifier:
    """Estimate labels from the votes and fit the final classifier on them."""
    names = ["kind", *FEATURES]
    rows = found.where("valid").groupBy(*names).agg(F.count("*").alias("n")).orderBy(*names).collect()
    if not rows:
        return SpanClassifier()
    x, n = np.array([[r[c] for c in names] for r in rows]), np.array([r["n"] for r in rows], float)
    label = estimated_labels(x[:, 0], x[:, 1: 1 + len(VOTES)], n)
    pairs = sorted({(name, int(v)) for c, name in enumerate(names) if name != "kind" for v in x[:, c]})
    wide = np.stack([(x[:, names.index(name)] == v).astype(float) for name, v in pairs], axis=1)
    w = fit_logistic(wide, label, n * min(1.0, 10_000 / n.sum()))
    return SpanClassifier(dict(zip(pairs, w[:-1].tolist())), float(w[-1]))


def spans(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of every row: structs of start, kind (its place in
    ``PATTERNS``) and end, in that order."""
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = candidates(docs)
    reported = F.when(F.col("kind") < len(BASE), F.col("valid")).otherwise(F.col("valid") & learn(found).accepts(F.col))
    return found.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(
        F.when(reported, F.struct("start", "kind", "end")))).alias("spans")).drop("row_id")


def masked(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, as in ``[EMAIL]``;
    ``n_chars`` follows where the table has it."""
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    net = learn(candidates(texts))

    def accepted(kind: str) -> Callable[[Column, Column, Column], Column]:
        def personal(gaps: Column, hits: Column, i: Column) -> Column:
            own = features(kind, hits[i], F.right(gaps[i], F.lit(CONTEXT)), F.left(gaps[i + 1], F.lit(CONTEXT)))
            return valid(kind, hits[i]) & net.accepts(own.__getitem__)
        return personal

    docs = without_rules(docs, "text")
    for kind in ORDER[len(BASE):]:
        docs = docs.withColumn("text", _marked(F.col("text"), kind, accepted(kind)))
    text = F.col("text")
    for kind, mark in MARKS.items():
        text = F.regexp_replace(text, f"{mark}{FILL}*", f"[{kind.upper()}]")
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of the ``documents`` table: counts by rule, a digest of the
    rules' spans, and all spans as text."""
    names = F.array(*map(F.lit, PATTERNS))

    def text(listed: Column) -> Column:
        return F.array_join(F.transform(listed, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    found = spans(table(spark, sf_dir, "documents"))
    counts = [F.size(F.filter("spans", _of_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(BASE)]
    return found.select("doc_id", *counts, F.sha2(text(F.filter("spans", lambda s: s["kind"] < len(BASE))), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def _of_kind(i: int) -> Callable[[Column], Column]:
    return lambda s: s["kind"] == i
