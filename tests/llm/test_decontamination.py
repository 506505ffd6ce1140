"""Benchmark items in texts: exact, with other numbers and names, in part, and by chance."""

from __future__ import annotations

from pricelens.llm.decontamination import find_items

# Invented benchmark questions.
ITEMS = [
    (1, "A farmer named Alice sells 12 kg of apples to Bob and then sells 12 kg more to Carol before the market closes."),
    (2, "the quick brown fox jumps over a very lazy dog while it rains all day in the old town"),
    (3, "too short"),
    (4, None),
    (5, "six words are all it takes"),
]


def found(spark, texts, items=ITEMS):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["changed_slots"] for r in find_items(docs, items).collect()}


def test_exact_and_changed_items(spark):
    changed = ITEMS[0][1].replace("12", "35").replace("Alice", "Dora").replace("Carol", "Emil")
    torn = ITEMS[0][1].replace("12 kg of", "35 kg of").replace("Bob", "Dora")  # 12 becomes 35 once and stays 12 once
    texts = [
        "Some words first. " + ITEMS[0][1] + " And more after it.",
        "Some words first. " + changed,
        torn,
        "some text " + ITEMS[1][1].upper() + " more",
        "the quick brown fox jumps over a very different thing",
        "well, six words are all it takes!",
        "too short", "", None, ITEMS[1][1] + " " + ITEMS[1][1],
    ]
    hits = found(spark, texts)
    assert hits[0, 1] == 0 and hits[1, 1] == 3
    assert (2, 1) not in hits
    assert set(hits) == {(0, 1), (1, 1), (3, 2), (5, 5), (9, 2)}


def test_changed_names_at_the_start_of_sentences(spark):
    items = [
        (1, "Tom has 12 apples. Tom gives 4 to Anna."),
        (2, "Where do the old boats go at night? Nobody in the harbour knows."),
    ]
    texts = [
        items[0][1].replace("Tom", "Jim"),
        "A question:\n" + items[0][1].replace("Tom", "Jim").replace("12", "30"),
        items[0][1].replace("Tom has", "Jim has"),  # Tom becomes Jim once and stays Tom once
        items[1][1],
        "Nobody knows where.",
        "When" + items[1][1].removeprefix("Where").replace("Nobody", "Everybody"),
        "she asked when and where, but nobody and not everybody knew",
    ]
    hits = found(spark, texts, items)
    assert hits == {(0, 1): 1, (1, 1): 2, (3, 2): 0}


def test_empty_tables(spark):
    assert found(spark, ITEMS[:0]) == {}
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    assert find_items(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0
