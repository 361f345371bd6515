import random
import re

from pyspark.sql import functions as F

from orderlens.llm.decontamination import count_short_items, drop_leaks, find_leaks


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def make_rows():
    """Made-up words; some documents hold whole, edited or half items."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(3))
    items = [" ".join(word() for _ in range(n)) for n in (5, 6, 9, 16, 31, 32, 60, 200)]
    docs = [" ".join(word() for _ in range(n)) for n in (0, 3, 5, 50, 3000)]
    for item in items:
        words = item.split()
        filler = [word() for _ in range(400)]
        docs.append(" ".join(filler[:200] + words + filler[200:]))
        docs.append(item.upper().replace(" ", ", "))
        docs.append(" ".join(filler + words[: len(words) // 2]))
        for cut in (0.1, 0.2, 0.3):
            docs.append(" ".join(filler[:9] + words[int(len(words) * cut) :]))
    return docs, items


def test_finds_the_same_pairs_as_all_against_all(spark, docs_of):
    docs, items = make_rows()
    table = spark.createDataFrame([*enumerate(items), (90, "too short"), (91, None), (0, items[0])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_leaks(docs_of(list(enumerate(docs))), table).collect()}
    expected = {}
    for i, d in enumerate(docs):
        for j, t in enumerate(items):
            share = len(shingles(t) & shingles(d)) / len(shingles(t))
            if share >= 0.8:
                expected[i, j] = share
    assert len(expected) >= 2 * len(items)
    assert found == expected
    kept = {r["doc_id"] for r in drop_leaks(docs_of(list(enumerate(docs))), table).collect()}
    assert kept == set(range(len(docs))) - {i for i, _ in expected}


def test_odd_rows(spark, docs_of):
    passage = "one two three four five six seven"
    items = spark.createDataFrame([(1, passage)], "item_id long, text string").withColumn("hash", F.lit(0))
    docs = docs_of([(1, None), (2, ""), (None, passage), (3, passage), (3, "other words"), (4, passage), (4, passage)])
    docs = docs.withColumn("item_id", F.lit(5)).withColumn("row_key", F.lit("x"))
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(1, None), (2, ""), (3, "other words")]
    none = items.limit(0)
    assert find_leaks(docs, none).collect() == [] and drop_leaks(docs, none).count() == 7
    assert find_leaks(docs.limit(0), items).collect() == []


def test_scripts_without_spaces(spark, docs_of, caplog):
    texts = ["水的沸点在高山上为什么会降低", "なぜ空は青く見えるのですか", "ทำไมน้ำทะเลจึงเค็ม"]
    items = spark.createDataFrame([*enumerate(texts), (8, "two words"), (9, None)], "item_id long, text string")
    docs = docs_of([(i, f"前言{t}后记 and more") for i, t in enumerate(texts)] + [(7, "高山上的水很冷")])
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert count_short_items(items) == 2
    assert "2 items have fewer than 5 words" in caplog.text
