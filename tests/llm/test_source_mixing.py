"""Targets, rates and copies of a mix against plain computations."""

from __future__ import annotations

import math
import random
import re

import pytest

from fieldspark.llm.source_mixing import document_mix, mixed, source_targets, tilts

SCHEMA = "doc_id long, text string, source string, size string, target string"


def shared_targets(sizes: dict) -> dict:
    """Share 150 % of all words by weight, handing on what exceeds twice a source."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: 2.0 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


def made_up_documents(n: int = 700) -> list[tuple]:
    """Texts made up for the test: a source with a third of all rows, short and very
    long texts, empty ones, and equal rows."""
    rng = random.Random(4)
    names = ["b", "a", "é", None, "Z", "c", ""]
    rows = []
    for i in range(n):
        source = "b" if rng.random() < 0.35 else rng.choice(names)
        words = int(rng.lognormvariate(3, 1.2)) if i % 3 else 40
        rows.append((i, " \t".join(["wörd"] * words), source, "x", "y"))
    rows += [(n, "w " * 6000, "b", "x", "y"), (n + 1, None, "a", "x", "y"), (n + 2, " \n", None, "x", "y"), (None, "one two", "c", "x", "y")]
    return rows + rows[:5] * 3


def words(text: str | None) -> int:
    return len(re.findall("[^ \t\n\v\f\r]+", text or ""))


def test_mix_meets_its_targets(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = mixed(docs).collect()
    assert sorted((str(r.doc_id), r.size, str(r.source)) for r in got) == sorted((str(r[0]), words(r[1]), str(r[2])) for r in rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + words(text)
    want = shared_targets(sizes)
    for source in sizes:
        mine = [r for r in got if r.source == source]
        assert mine[0].source_size == sizes[source] and mine[0].target == pytest.approx(want[source])
        assert abs(sum(r.copies * r.size for r in mine) - want[source]) <= 5
    assert {r.copies for r in got} == {0, 1, 2}
    again = mixed(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_tilts_solve_the_balance(spark):
    rng = random.Random(8)
    rows = [(s, size, rng.randint(1, 30)) for s in ("a", "b", "c") for size in rng.sample(range(1, 4000), 60)]
    lengths = spark.createDataFrame(rows, "source string, size long, n long")
    targets = source_targets(lengths, share=1.2)
    for r in tilts(lengths, targets).collect():
        own = [(size, n) for s, size, n in rows if s == r.source]
        if r.tilt is None:
            assert r.target == 2 * r.source_size
            continue
        low, high = -1.0, 1.0
        for _ in range(200):  # bisection instead of Newton's method
            tilt = (low + high) / 2
            taken = sum(n * size * 2 / (1 + math.exp(min(700, -tilt * size))) for size, n in own)
            low, high = (tilt, high) if taken < r.target else (low, tilt)
        assert r.tilt == pytest.approx(tilt, rel=1e-3, abs=1e-9)


def test_small_and_empty_tables(spark):
    assert mixed(spark.createDataFrame([], SCHEMA)).count() == 0
    blank = mixed(spark.createDataFrame([(1, None, "a", "", ""), (2, "", None, "", "")], SCHEMA)).collect()
    assert {(r.size, r.target) for r in blank} == {(0, 0.0)}
    one = mixed(spark.createDataFrame([(1, "a b c", "s", "", "")], SCHEMA)).first()
    assert (one.target, one.copies) == (4.5, 2)  # 1.5 copies, the nearest whole number


def test_text_longer_than_its_source_otherwise(spark):
    rows = [(0, "w " * 300000, "a", "", "")] + [(i, "w " * 100, "a", "", "") for i in range(1, 50)]
    copies = {r.doc_id: r.copies for r in mixed(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert copies[0] in (1, 2) and len({copies[i] for i in range(1, 50)}) == 1  # the others make up for it


def test_table_job_counts_words(spark, scratch):
    spark.createDataFrame(made_up_documents(90), SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    got = document_mix(spark, scratch).collect()
    assert all(0 <= r.taken <= 2 * r.size and r.taken == r.copies * r.size for r in got)
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(1.5 * sum(r.size for r in got))
