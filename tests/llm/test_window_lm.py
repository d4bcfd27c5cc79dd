"""The window network: its gradient, its gain from training, and odd rows."""

from __future__ import annotations

import random

import numpy as np

from fieldspark.llm import window_lm as lm


def test_training_follows_the_gradient():
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 5, 200)
    around = lm.contexts(ids, np.array([0, 120, 200]))
    weights = rng.normal(0, 0.1, lm._SIZES[-1])
    moved, squares = weights.copy(), np.full(len(weights), 1e12)  # plain small steps
    lm.train_on(moved, squares, ids, around, rate=1e6 * 1e-3)
    step = (weights - moved) / 1e-3
    for i in [int(np.abs(step).argmax()), *rng.choice(np.flatnonzero(step), 5)]:
        up, down = weights.copy(), weights.copy()
        up[i] += 1e-2
        down[i] -= 1e-2
        slope = -(lm.log_likelihood(up, ids, around).mean(dtype=float) - lm.log_likelihood(down, ids, around).mean(dtype=float)) / 2e-2
        assert abs(slope - step[i]) < 1e-3 + 0.02 * abs(slope)


def test_contexts_stay_within_texts():
    around = lm.contexts(np.array([1, 2, 3, 4]), np.array([0, 3, 3, 4]))
    end = lm.VOCABULARY
    assert around.tolist() == [[end, end, 1, end], [end, 1, 2, end], [2, 3, end, end], [3, end, end, end]]


def test_ordered_text_scores_above_shuffled(spark):
    """Sentences made up for the test."""
    rng = random.Random(4)
    cycle = "the cat sat on a mat and then it ran to my old house".split()
    rows = [(i, " ".join(cycle[(i + k) % len(cycle)] for k in range(120))) for i in range(300)]
    mixed = cycle * 9
    rng.shuffle(mixed)
    rows += [(900, " ".join(mixed)), (901, None), (902, " "), (None, rows[0][1]), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string")
    got = {r.doc_id: r for r in lm.score_documents(docs).collect()}
    assert got[0].log_likelihood / got[0].n_words > got[900].log_likelihood / got[900].n_words + 1
    assert (got[901].n_words, got[901].log_likelihood, got[902].log_likelihood) == (0, 0, 0)
    assert got[None].log_likelihood == got[0].log_likelihood
    assert lm.score_documents(docs.where("doc_id < 0")).count() == 0


def test_each_rare_word_has_its_own_probability(spark, monkeypatch):
    """Words made up for the test: 'zaab' and 'zbab' have one class, but not one frequency."""
    common = " ".join(f"w{i}x" for i in range(lm.FREQUENT))
    rows = [(i, common) for i in range(20)] + [(100 + i, "w1x zaab w2x") for i in range(8)] + [(200, "w1x zbab w2x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for share in (lm.COMMON_SHARE, 0.9):  # looked up in the tasks, and joined
        monkeypatch.setattr(lm, "COMMON_SHARE", share)
        got = {r.doc_id: r.log_likelihood for r in lm.score_documents(docs).collect()}
        assert len(got) == len(rows) and abs(got[100] - got[200] - np.log(8)) < 1e-3
