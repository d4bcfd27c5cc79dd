"""Benchmark passages in documents, re-parameterised copies included.

Texts are reduced to templates: numbers, names and units of measure become
typed placeholders, other words lose their case, marks vanish.  Every window of
``WINDOW`` template words is hashed, and the documents' windows are joined with
the benchmark's by hash.  Windows that keep the same distance to the item form
one aligned piece, and an inserted or missing word starts the next.  A piece counts
when its slots are consistent: each name, number or unit of the item has one
counterpart in the document throughout, and no two names or units share theirs.  Of
other pieces, the windows with the item's own values count.  A document holds a copy when its pieces together cover ``MIN_COVERAGE`` of the item's windows, or
when one has ``MIN_RUN`` windows in a row, however long the item is.

Names are capitalised words within a sentence, and common given names.  The first
word of an item looks like a name where the item is quoted after a comma or colon,
so its first window is looked for in both forms.

Defined results: null and empty texts hold nothing; items shorter than a window
are matched as a whole, those under ``MIN_WORDS`` words are too short to tell a
copy from chance and are left out; documents without ``doc_id`` are not reported
and never removed; repeated documents are reported once; empty tables give no
rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.expressions import let
from fieldspark.llm.storage import stored, table

WINDOW = 8
MIN_WORDS = 5
MIN_COVERAGE = 0.3
MIN_RUN = 6  # thirteen words

#: Units of measure and currencies.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles metre metres meter meters kilometre "
         "kilometres kilometer kilometers g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons "
         "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes hour hours day days week "
         "weeks month months year years mph kmh percent degrees dollar dollars cent cents euro euros usd eur gbp").split()
#: Common given names, which also start sentences.
GIVEN_NAMES = ("Alice Bob Carol Dave Emma Frank Grace Henry Jack James Jane John Julia Kate Laura Lisa Maria Mark Mary "
               "Mia Michael Noah Olivia Paul Peter Sam Sarah Sofia Susan Tom William").split()

_NAME = "\u0001"  # put before names; never part of a word


def _windows(text: Column, sizes: list[int]) -> Column:
    """All windows of a text: hash, place, and the values in its slots."""
    marked = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;:] )", _NAME)
    words = F.regexp_extract_all(marked, F.lit(rf"{_NAME}?[\p{{L}}\p{{N}}]++(?:(?<=\p{{N}})[.,]\p{{N}}++)*+"), F.lit(0))

    def kind(w: Column) -> Column:
        return (F.when(w.startswith(_NAME) | w.isin(GIVEN_NAMES), F.lit("<name>"))
                .when((w >= "0") & (w < ":"), F.lit("<number>")).when(F.lower(w).isin(UNITS), F.lit("<unit>")))

    typed = F.transform(words, lambda w: let(kind(w), lambda k: F.struct(
        F.xxhash64(F.coalesce(k, F.lower(w))).alias("key"),
        F.when(k.isNotNull(), F.lower(F.ltrim(w, F.lit(_NAME)))).otherwise("").alias("slot"))))

    def windows(t: Column, size: int) -> Column:
        places = F.when(F.size(t["key"]) >= size, F.sequence(F.lit(1), F.size(t["key"]) - size + 1)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.struct(
            F.xxhash64(F.slice(t["key"], i, size)).alias("hash"), i.alias("place"),
            F.array_join(F.slice(t["slot"], i, size), "|").alias("slots")))

    return let(let(typed, lambda t: F.struct(t["key"].alias("key"), t["slot"].alias("slot"))),
               lambda t: F.concat(*[windows(t, size) for size in sizes]))


def _item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, hash, item_place, item_slots, first, size, n) of all benchmark windows;
    ``first`` is the first word where it was taken for a name, which must be the same in a copy."""
    texts = benchmark.where("item_id is not null").select("item_id", F.col("text").cast("string").alias("text"))

    def sized(size: int) -> Column:
        return F.transform(_windows(F.col("text"), [size]), lambda w: w.withField("size", F.lit(size)))

    def all_windows(texts: DataFrame) -> DataFrame:
        return texts.select("item_id", F.explode(F.concat(*map(sized, range(MIN_WORDS, WINDOW + 1)))).alias("w")
                            ).select("item_id", "w.*")

    quoted = texts.withColumn("text", F.regexp_replace("text", r"^([^\p{L}\p{N}]*+)(?=\p{Lu}\p{Ll})", f"$1{_NAME}"))
    first = all_windows(quoted).where("place = 1").withColumn("first", F.substring_index("slots", "|", 1)).where("first != ''")
    found = all_windows(texts).withColumn("first", F.lit(None).cast("string")).unionByName(first)
    longest = found.groupBy("item_id").agg(F.max("size").alias("size"))
    found = found.join(longest, ["item_id", "size"])  # shorter windows only where the item has no full one
    n = found.groupBy("item_id").agg(F.count_distinct("place").alias("n"))
    return found.join(n, "item_id").select("item_id", "hash", F.col("place").alias("item_place"),
                                           F.col("slots").alias("item_slots"), "first", "size", "n").distinct()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, coverage, n_changed) for every document that holds a copy
    of a benchmark item; ``n_changed`` counts the item's values that have another one there."""
    items = stored(_item_windows(benchmark), "items")
    sizes = [r["size"] for r in items.select("size").distinct().collect()] or [WINDOW]  # at most four
    hashes = stored(items.select("hash").distinct(), "hashes")  # Spark broadcasts it if it is small enough
    found = (docs.where("doc_id is not null").select("doc_id", F.explode(_windows(F.col("text").cast("string"), sizes)).alias("w"))
             .select("doc_id", "w.hash", "w.place", "w.slots").join(hashes, "hash", "left_semi").join(items, "hash")
             .where(F.col("first").isNull() | (F.substring_index("slots", "|", 1) == F.col("first"))))
    same = F.when(F.col("slots") == F.col("item_slots"), F.col("item_place"))
    pairs = F.arrays_zip(F.split("item_slots", r"\|").alias("item"), F.split("slots", r"\|").alias("doc"))
    pieces = found.groupBy("doc_id", "item_id", "n", (F.col("place") - F.col("item_place")).alias("shift")).agg(
        F.array_sort(F.collect_set("item_place")).alias("places"),  # sets bounded by the item's own length
        F.array_sort(F.collect_set(same)).alias("same"),
        F.array_distinct(F.flatten(F.collect_set(F.filter(pairs, lambda p: p["item"] != "")))).alias("slots"))

    def unique(slots: Column, name: str) -> Column:
        return F.size(F.array_distinct(F.transform(slots, lambda p: p[name]))) == F.size(slots)

    no_numbers = F.filter("slots", lambda p: ~p["doc"].rlike("^[0-9]"))  # two numbers may become the same one
    consistent = unique(F.col("slots"), "item") & unique(no_numbers, "doc")
    pieces = pieces.withColumn("places", F.when(consistent, F.col("places")).otherwise(F.col("same"))).where(F.size("places") > 0)
    run = F.size(F.filter("places", lambda p, i: F.get("places", i + (MIN_RUN - 1)) == p + (MIN_RUN - 1))) > 0
    changed = F.transform(F.filter("slots", lambda p: p["item"] != p["doc"]), lambda p: p["item"])
    copies = pieces.groupBy("doc_id", "item_id", "n").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.col("n")).alias("coverage"),
        F.max(run).alias("run"),
        F.size(F.array_distinct(F.flatten(F.collect_set(changed)))).cast("long").alias("n_changed"))
    return copies.where(F.col("run") | (F.col("coverage") >= MIN_COVERAGE)).select("doc_id", "item_id", "coverage", "n_changed")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    found = stored(leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copies of ``benchmark`` items in the ``documents`` table."""
    return leaks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
