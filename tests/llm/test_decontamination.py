"""Benchmark copies: exact, re-parameterised and inconsistent ones."""

from __future__ import annotations

from fieldspark.llm.decontamination import benchmark_leaks, leaks, without_leaks
from fieldspark.llm.storage import table

#: Questions and documents made up for the test.
ITEMS = [(1, "A train with Anna leaves at 7 and travels 120 km before Anna meets Otto, who waited 7 hours for the train."),
         (2, "Which colour has the sky?"), (3, "Too short"), (4, None), (None, "A question without any id is never looked for"),
         (5, "Alice buys 12 apples and eats 5 of them on the way home, how many are left?")]
DOCS = {1: "Before. A train with Anna leaves at 7 and travels 120 km before Anna meets Otto, who waited 7 hours for the train. After",
        2: "a train with Berta leaves at 9 and travels 340 miles before Berta meets Karl, who waited 9 days for the train",
        3: "A train with Berta leaves at 9 and travels 340 km before Karl meets Otto, who waited 8 hours for the train.",
        4: "They ask: which colour has the sky? Nobody knows.", 5: "A train leaves at 7. The sky has a colour. Too short", 6: None, 7: "",
        8: "Bob buys 30 apples and eats 4 of them on the way home, how many are left?", 9: "plain words " * 40000}


def test_made_up_questions(spark):
    items = spark.createDataFrame([(*r, "x") for r in ITEMS], "item_id long, text string, slots string")
    rows = [*DOCS.items(), (1, DOCS[1]), (None, DOCS[1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, hash int")
    got = {(r.doc_id, r.item_id): r for r in leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 1), (4, 2), (8, 5)}
    assert got[1, 1].n_changed == 0 and got[2, 1].n_changed >= 4 and got[1, 1].coverage == 1
    left = [r.doc_id for r in without_leaks(docs, items).collect()]
    assert sorted(i for i in left if i) == [3, 5, 6, 7, 9] and None in left
    assert leaks(docs.where("hash = 2"), items).count() == leaks(docs, items.where("item_id = 9")).count() == 0


def test_verbatim_copies_are_all_found(spark, sf001):
    texts = {r.item_id: r.text for r in table(spark, sf001, "benchmark").collect()}
    docs = {r.doc_id: r.text or "" for r in table(spark, sf001, "documents").collect()}
    want = {(d, i) for d, t in docs.items() for i, item in texts.items() if item in t}
    assert want and {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, sf001).collect()} == want


def found(spark, items, docs):
    """(document, item) of all copies, by their places in the lists."""
    return {(r.doc_id, r.item_id) for r in leaks(spark.createDataFrame([*enumerate(docs)], "doc_id long, text string"),
                                                 spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}


def test_inserted_words_and_long_quotes(spark):
    """Words made up for the test."""
    short, long = [f"a{i}" for i in range(36)], [f"b{i}" for i in range(1000)]
    docs = [" ".join([*short[:12], "new", *short[12:24], "new", *short[24:]]), " ".join(["so", *long[500:522], "so"]),
            " ".join([*short[:12], "new", *long[:12]])]
    assert found(spark, [" ".join(short), " ".join(long)], docs) == {(0, 0), (1, 1)}


def test_capitalised_quotes(spark):
    """Sentences made up for the test."""
    docs = ["They ask: Which colour has the sky?", "Which colour has the sky?", "They say: That colour has the sky."]
    assert found(spark, ["Which colour has the sky?"], docs) == {(0, 0), (1, 0)}


def test_one_odd_number_does_not_hide_a_copy(spark):
    """Questions made up for the test."""
    item = "a box holds 7 red balls and some more lie under the old table near the door while 7 blue balls roll away over 5 stairs"
    docs = [item.replace("7 blue", "8 blue"), item.replace("7", "5"), item.replace("7 red", "6 red").replace("7 blue", "8 blue")[:40]]
    assert found(spark, [item], docs) == {(0, 0), (1, 0)}
