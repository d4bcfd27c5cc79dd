"""Fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import xxhash

from fieldspark.llm.simhash import close_pairs, fingerprint, keep_one_of_each, near_duplicates
from fieldspark.llm.components import components

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lowered).split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_rows() -> list[tuple]:
    """Texts made up for the test: copies, near copies, odd and empty ones."""
    rng = random.Random(5)
    base = [" ".join(rng.choice("ab cd éf gh ij kl mn op".split()) + str(rng.randrange(99)) for _ in range(300))
            for _ in range(12)]
    texts = base + base[:3] + [t.replace(t.split()[7], "CHANGED", 1) for t in base[:6]]
    texts += ["", None, " \n", "One two", "one TWO", "x y z", "Ünder ÄB c d e"] + ["word " * 70000]
    return [(i, t, "clash") for i, t in enumerate(texts, 3)] + [(None, base[0], "c"), (5, base[2], "c")]


def expected_groups(rows: list[tuple]) -> dict[int, int]:
    prints = [(r[0], plain_fingerprint(r[1] or "")) for r in rows]
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i][1] ^ prints[j][1]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min(p[0] for p, h in zip(prints, group) if h == g and p[0] is not None) for g in set(group)}
    return {p[0]: low[g] for p, g in zip(prints, group) if p[0] is not None}


def test_fingerprint_matches_plain_version():
    for _, text, _ in made_up_rows()[:-3]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text or "")


def test_groups_match_brute_force(spark):
    rows = made_up_rows()
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == expected_groups(rows)


def test_close_pairs_lose_none(spark):
    rng = random.Random(1)
    values = [rng.getrandbits(64) for _ in range(60)]
    for v in list(values):  # neighbours at 1 to 6 bits
        for n in range(1, 7):
            w = v
            for b in rng.sample(range(64), n):
                w ^= 1 << b
            values.append(w)
    signed = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    got = {tuple(r) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    mask = (1 << 64) - 1
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and ((a & mask) ^ (b & mask)).bit_count() <= 4}


def test_cells_are_joined_by_one_number(spark):
    """Every fingerprint has many cells, so their rows are kept short and sort by a single key."""
    plan = close_pairs(spark.range(9).withColumnRenamed("id", "fp"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin \[cell#\d+L?\], \[cell#\d+L?\]", plan)
    assert re.search(r"Generate explode\(.*\), \[fp#\d+L?\], false, \[cell#\d+L?\]", plan)


def test_components_of_chain_and_empty(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    got = {r.node: r.root for r in components(chain, "a", "b").collect()}
    assert got == {**{i: 0 for i in range(1, 41)}, 90: 80}
    assert components(chain.where("a < 0"), "a", "b").count() == 0


def test_one_of_each_group_stays(spark):
    rows = made_up_rows()
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fp"]
    ids = sorted(r.doc_id for r in kept.where("doc_id is not null").collect())
    assert ids == sorted(set(expected_groups(rows).values()))
    assert keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_are_not_broadcast(spark):
    """The driver's memory must not hold the grid cells or links, however small Spark thinks they are."""
    few = spark.range(50).withColumnRenamed("id", "fp")
    assert few.join(few.alias("b"), "fp")._jdf.queryExecution().toString().count("BroadcastHashJoin")
    docs = few.selectExpr("fp as doc_id", "concat('some made up words ', fp) as text")
    for frame in (close_pairs(few), near_duplicates(docs), keep_one_of_each(docs.unionByName(docs))):
        plan = frame._jdf.queryExecution().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
