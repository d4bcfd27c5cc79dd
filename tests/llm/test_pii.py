"""Personal data against a plain version of the rules; all numbers and addresses
are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np

from fieldspark.llm.pii import FEATURES, PATTERNS, VOTES, candidates, estimated_labels, masked, reliabilities, spans

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def passes(kind: str, hit: str) -> bool:
    digits = re.sub("[^0-9]", "", hit)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in hit.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def texts() -> list[str | None]:
    rng = random.Random(8)
    pieces = ["a.b@c.de", "x@y@z.com", "p@q.r.", "1.2.3.4", "001.2.3.256", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (555) 010-9999",
              "4111-1111-1111-1112", "+49 30 1234567 ", "é𝒳", "\n", " ", "12", "-", "+", "call 555 010 9999 now", "%", "me (at) home (dot) org"]
    made = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14))) for _ in range(120)]
    return [*made, None, "", "a" * 9000, "9" * 9000, "a.b" * 3000, "+1" + "(" * 9000, "1.2.3.4 " * 3000, made[0]]


def test_rules_match_plain_version(spark):
    rows = [(i if i else None, t, 1) for i, t in enumerate(texts())]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in spans(spark.createDataFrame(rows, "doc_id long, text string, kind int")).collect()}
    assert len(got) == len(rows)
    for doc, text, _ in rows:
        want = sorted((m.start(), k, m.end()) for k, (kind, rule) in enumerate(PLAIN.items())
                      for m in re.finditer(rule, text or "") if passes(kind, m[0]))
        assert [s for s in got[doc] if s[1] < len(PLAIN)] == want, text


def test_masking_removes_what_was_found(spark):
    rows = [(1, "mail a.b@c.de or call +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.1.2.3 v2", 7), (2, "nothing 12", 7), (3, None, 0)]
    out = {r.doc_id: r for r in masked(spark.createDataFrame(rows, "doc_id long, text string, n_chars long")).collect()}
    assert out[1].text == "mail [EMAIL] or call [PHONE], card [CARD], host [IP] v2" and out[1].n_chars == len(out[1].text)
    assert out[2].text == "nothing 12" and out[3].text is None
    assert spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_reliable_labelers_win():
    rng = np.random.default_rng(0)
    truth = rng.random(20000) < 0.4
    cast = np.stack([np.where(rng.random(20000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.55)], axis=1)
    patterns, where, n = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    p = estimated_labels(np.zeros(len(patterns)), patterns, n.astype(float))
    assert ((p[where.ravel()] > 0.5) == truth).mean() > 0.94
    assert list(PATTERNS)[:4] == list(PLAIN)


def judgement_rows() -> list[tuple[int, str]]:
    """Sentences made up for the test: the same shapes of numbers, names and places, personal or not."""
    rng = random.Random(6)
    rows = []
    for i in range(60):
        number = f"{rng.randrange(200, 899)} {rng.randrange(100, 199)} {rng.randrange(1000, 9999)}"
        rows += [(1000 + i, f"please call me on {number} in the evening"), (2000 + i, f"the ratio table = {number} in the appendix"),
                 (3000 + i, f"a letter from {rng.choice(['Maria', 'Peter', 'Julia', 'Thomas'])} {rng.choice(['Lindner', 'Carver', 'Moreau'])} arrived, name and all"),
                 (4000 + i, f"under the {rng.choice(['General Public', 'Open Data', 'Common Use'])} License you may copy it"),
                 (5000 + i, f"her address is {rng.randrange(1, 99)} {rng.choice(['Baker', 'Mill', 'Station'])} {rng.choice(['Street', 'Road'])} now"),
                 (6000 + i, f"see chapter {rng.randrange(1, 99)} {rng.choice(['Results Overview', 'Further Reading'])} for more"),
                 (7000 + i, f"write to user{i}@mail{i}.com or +49 30 {rng.randrange(1000000, 9999999)} today")]
    return rows


def test_votes_decide_about_equal_looking_candidates(spark):
    docs = spark.createDataFrame(judgement_rows(), "doc_id long, text string")
    kinds = list(PATTERNS)
    added = {r.doc_id: {kinds[s.kind] for s in r.spans if s.kind >= len(PLAIN)} for r in spans(docs).collect()}
    want = {1: {"number"}, 2: set(), 3: {"name"}, 4: set(), 5: {"street"}, 6: set(), 7: set()}
    wrong = [(d, found) for d, found in added.items() if (found - {"name"} if d // 1000 == 5 else found) != want[d // 1000]]
    assert not wrong
    clean = {r.doc_id: r.text for r in masked(docs).collect()}
    assert clean[1000] == "please call me on [NUMBER] in the evening" and "[NAME] arrived" in clean[3000] and "is [STREET] now" in clean[5000]
    assert all(clean[d] == text for d, text in judgement_rows() if d // 1000 in (2, 4, 6))
    found = candidates(docs).where("kind is not null").groupBy("kind", *FEATURES).count().toPandas()
    cast, n = found[VOTES].to_numpy(), found["count"].to_numpy(float)
    share = reliabilities(cast, estimated_labels(found["kind"].to_numpy(), cast, n), n)
    assert min(share) > 0.5 and max(share) - min(share) > 0.05
