"""Near-duplicate documents by SimHash fingerprints.

A document's 64-bit fingerprint takes, bit by bit, the majority of the
XXH64 hashes of its word shingles.  Documents whose fingerprints differ in
at most ``max_bits`` bits are linked, and linked documents form a group.

Links are found without comparing all pairs.  A fingerprint is cut into 32
segments of two bits and mapped to the number of set bits in each.  The
Manhattan distance of two such count vectors never exceeds the bit
distance, so close fingerprints have close vectors.  The 32 coordinates are
cut into ``max_bits + 3`` bands: a distance of ``max_bits`` touches at most
that many bands, so at least three bands are equal, and fingerprints meet in
the grid cells named by each choice of three bands.  Within a cell the
Manhattan bound, then the exact distance decides.  No link is lost.  All joins
sort and merge: ids and fingerprints pack so well in files that a table small
enough for Spark to broadcast can still fill the driver's memory.

Defined results: null and white-space-only texts have fingerprint zero and
are linked like any other; texts of fewer words than a shingle are one
shingle; repeated rows share a group; a row without ``doc_id`` belongs to
its group but never names it (the group's id is null if no row has one);
other columns of the input are ignored; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldspark.llm.components import components
from fieldspark.llm.storage import stored, table
from fieldspark.llm.text_arrays import blocks

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Majority fingerprint of a UTF-8 text, ASCII letters in lower case."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n = len(words) - shingle + 1
    joined = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(SEED)), np.dtype(">u8"), n)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):  # bounds the unpacked bits of a very long text
        part = hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) of every document; fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros(batch.num_rows, np.uint64)
            for first, end, data, at in blocks(batch.column("text")):
                raw = data.tobytes()
                for i in range(end - first):
                    values[first + i] = fingerprint(raw[at[i]: at[i + 1]], shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, fp long")


def segment_counts(fp: Column) -> Column:
    """Set bits of each two-bit segment in unary (0, 1 or 2 as 00, 01, 11), so
    that the Manhattan distance of two vectors is the bit count of their XOR."""
    low = F.lit(0x5555555555555555)
    half = F.shiftrightunsigned(fp, 1)
    one, two = fp.bitwiseOR(half).bitwiseAND(low), fp.bitwiseAND(half).bitwiseAND(low)
    return one.bitwiseOR(F.shiftleft(two, 1))


def grid_masks(max_bits: int) -> list[int]:
    """For each choice of three among ``max_bits + 3`` bands, the mask of its bits."""
    n = max_bits + 3
    edges = [2 * (32 * i // n) for i in range(n + 1)]
    bands = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(n)]
    masks = [sum(three) for three in combinations(bands, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def grid_cells(counts: Column, max_bits: int) -> Column:
    """The cells of a count vector, one for each choice of bands.

    Segments outside the choice hold 10, which is no count, so that cells of
    different choices are never equal and a cell needs no second key.
    """
    unused = -0x5555555555555556  # 10 in every segment
    return F.array(*[counts.bitwiseAND(F.lit(m)).bitwiseOR(F.lit(~m & unused)) for m in grid_masks(max_bits)])


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) for all distinct fingerprints a < b within ``max_bits`` bits.

    Each fingerprint is shuffled and sorted once per cell, so these rows hold
    nothing else; the counts of those that meet are worked out again.
    Spark's size estimate leaves out that each fingerprint has many cells, so
    the join is told to sort and merge instead of broadcasting them all.
    """
    cells = distinct.select("fp", segment_counts(F.col("fp")).alias("counts")).select(
        "fp", F.explode(grid_cells(F.col("counts"), max_bits)).alias("cell"))
    a, b = cells.alias("a"), cells.alias("b")
    near = [F.col("a.cell") == F.col("b.cell"), F.col("a.fp") < F.col("b.fp"),
            F.bit_count(segment_counts(F.col("a.fp")).bitwiseXOR(segment_counts(F.col("b.fp")))) <= max_bits,
            F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits]
    return a.join(b.hint("merge"), reduce(lambda x, y: x & y, near)).select(
        F.col("a.fp").alias("a"), F.col("b.fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) of every document; the component is named by
    the smallest ``doc_id`` that can be reached over links."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = components(close_pairs(distinct, max_bits), "a", "b")
    # A root is the least fingerprint of its component and has no row of its own.
    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = linked.join(distinct.hint("merge"), linked["node"] == distinct["fp"]).select("fp", "root", "first_id")
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = distinct.join(linked.join(names.hint("merge"), "root").select("fp", "component_id").hint("merge"), "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return marked.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: one row of each group stays, the
    one that names it.  Rows without ``doc_id`` stay, as no group can name them."""
    groups = stored(near_duplicates(docs, shingle, max_bits), "groups")
    named = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("copies"))
    repeated = named.where("copies > 1").select("doc_id")
    single = docs.join(named.where("copies = 1").select("doc_id").hint("merge"), "doc_id", "left_semi")
    kept = single.unionByName(docs.where("doc_id is null"))
    if not repeated.isEmpty():
        kept = kept.unionByName(docs.join(repeated.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(docs.columns)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, fingerprints in hexadecimal."""
    groups = near_duplicates(table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
