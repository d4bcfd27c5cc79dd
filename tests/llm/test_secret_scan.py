"""Secret scanning: the rules against a plain version, and the network's recall.

All credentials here are random strings made up for the test."""

from __future__ import annotations

import random
import re

from fieldspark.llm import secret_scan
from fieldspark.llm.secret_scan import candidates, findings, learn, scan

PLAIN = {"assign": re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
         "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}
LEAST = {"assign": 12, "access": 18, "hex": 16}


def made_up(rng: random.Random, letters: str, n: int) -> str:
    return "".join(rng.choice(letters) for _ in range(n))


def rows() -> list[tuple]:
    rng = random.Random(2)
    hexa, mixed = "0123456789abcdef", "ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789"
    out = []
    for i in range(240):
        filler = " ".join(made_up(rng, "aeilnorst", rng.randrange(2, 14)) for _ in range(12))
        piece = [f'Token = "{made_up(rng, hexa, 40)}"', f"api_key:{made_up(rng, mixed, rng.randrange(9, 40))}",
                 f"AKIA{made_up(rng, 'ABCDEFG0123', rng.randrange(9, 17))}", made_up(rng, "0123456789", 16),
                 made_up(rng, "é ü\n", 5), made_up(rng, mixed, 32)][i % 6]
        out.append((i, f"{filler} {piece} é {filler}", "clash"))
    return out + [(900, None, "x"), (901, "", "x"), (None, out[0][1], "x"), (902, "a" * 200000, "x"),
                  (903, "password " * 20000, "x"), (0, out[0][1], "x")]


def test_rules_match_plain_version():
    for _, text, _ in rows():
        text = text or ""
        want = sorted((kind, m.start(), m.end()) for kind, rule in PLAIN.items() for m in rule.finditer(text)
                      if len(m[m.lastindex or 0]) >= LEAST[kind])
        assert sorted(c[:3] for c in candidates(text) if c[0] in PLAIN) == want


def test_network_adds_unlabelled_secrets(spark):
    docs = spark.createDataFrame(rows(), "doc_id long, text string, found string")
    got = scan(docs).collect()
    assert len(got) == len(rows())
    added = {r.doc_id for r in got if any(s.kind == "other" for s in r.spans)}
    strings = set(range(5, 240, 6))  # long mixed strings without any name before them
    short_keys = set(range(2, 240, 6))  # some access keys are too short for the rule
    assert len(added & strings) >= 0.8 * len(strings) and added <= strings | short_keys
    assert [r.spans for r in got if r.doc_id in (900, 901)] == [[], []]
    assert all(0 <= s.probability <= 1 for r in got for s in r.spans)
    named = [s.probability for r in got if r.doc_id in range(0, 240, 6) for s in r.spans if s.kind == "assign"]
    assert len(named) >= 40 and sorted(named)[len(named) // 2] > 0.9  # the network agrees with the rule


def test_without_examples_only_rules_report(spark):
    docs = spark.createDataFrame([(1, "no secret here")], "doc_id long, text string")
    assert learn(findings(docs)) is None and scan(docs).first().spans == []
    assert scan(docs.where("doc_id > 5")).count() == 0


def test_network_trained_on_hexadecimal_findings_knows_other_keys(spark):
    """The rules find only hexadecimal keys here, most of them many times over."""
    rng = random.Random(4)
    words = [made_up(rng, "aeilnorst", rng.randrange(12, 20)) for _ in range(400)]
    keys = [made_up(rng, "0123456789abcdef", 40) for _ in range(300)]
    def prose() -> str:
        return " ".join(made_up(rng, "aeilnorst", rng.randrange(2, 9)) for _ in range(6))

    docs = [(i, f"{prose()} {rng.choice(words)} {prose()} token = {keys[i % 300]} {prose()}", None) for i in range(900)]
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    unnamed = [(1000 + i, f"{prose()} {made_up(rng, letters, rng.randrange(20, 41))} {prose()}", None) for i in range(300)]
    names = ["quarterly_report_2023_final", "src/main/tests/module12", "holiday-photos-part2", "IMG-20230412-seaside", "UserAccountSettings2",
             "release-notes-v12-draft", "invoice_template_2021", "chapter10/introduction", "backup_database_monday_3", "meeting-minutes-2024-05"]
    harmless = [(2000 + i, f"{prose()} {name} {prose()}", None) for i, name in enumerate(names)]
    got = scan(spark.createDataFrame([*docs, *unnamed, *harmless], "doc_id long, text string, lang string")).collect()
    added = {r.doc_id for r in got if any(s.kind == "other" for s in r.spans)}
    assert len([d for d in added if 1000 <= d < 2000]) >= 0.9 * len(unnamed)
    assert len([d for d in added if d >= 2000]) <= 1


def test_network_learns_from_every_distinct_finding(spark, monkeypatch):
    rng = random.Random(5)
    docs = [(i, f"{made_up(rng, 'aeilnorst', 14)} token = {made_up(rng, '0123456789abcdef', 40)}") for i in range(5000)]
    found = findings(spark.createDataFrame([*docs, *docs[:100]], "doc_id long, text string"))
    distinct = {(f.label, f.body) for r in found.collect() for f in r.found if f.label >= 0}
    assert len(distinct) > 9900
    assert learn(found).learned_from == len(distinct)
    monkeypatch.setattr(secret_scan, "FEW", 0)  # each round takes its own part
    assert learn(found).learned_from == len(distinct)
