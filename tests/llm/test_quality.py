import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlens.llm.quality import fit_quality, keep_good, quality_report


def make_docs(docs_of, count=600):
    """Made-up documents: every fourth is shouted, repeated or full of symbols."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeg") for _ in range(rng.randrange(2, 8)))
    rows = []
    for i in range(count):
        words = [word() for _ in range(rng.randrange(20, 90))]
        if i % 4 == 0:
            words = [[w.upper() + "!!" for w in words], [words[0]] * 50, [w + "***" for w in words]][i // 4 % 3]
        rows.append((i, " ".join(words), "en", f"s{rng.randrange(5)}", len(words)))
    return docs_of(rows)


def test_held_out_documents_are_told_apart(spark, docs_of):
    docs = make_docs(docs_of)
    labels = spark.range(300).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, 0).otherwise(1).alias("quality"))
    model = fit_quality(docs, labels.withColumn("good", F.lit("x")))
    rows = [r for r in quality_report(docs, model).collect() if r["doc_id"] >= 300]
    assert sum(r["keep"] == (r["doc_id"] % 4 != 0) for r in rows) >= 0.97 * len(rows)


def test_odd_rows(spark, docs_of):
    docs = docs_of([(1, None, None, None, None), (1, "", "en", "s", 0), (None, "a b", "en", "s", 3)]).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, None), (1, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    assert [r["keep"] for r in quality_report(docs, model).collect()] == [True] * 3
    assert keep_good(docs, model).columns == docs.columns
    assert keep_good(docs.limit(0), fit_quality(docs.limit(0), labels.limit(0))).collect() == []


def test_every_unlabelled_document_is_learned_from(spark):
    """A source that only unlabelled documents name counts as poor, wherever the hash of their ids puts them."""
    last = F.percent_rank().over(Window.orderBy(F.xxhash64("doc_id"))) > 0.9
    poor = F.col("doc_id") % 2 == 0
    docs = spark.range(10_000).select(F.col("id").alias("doc_id")).withColumn("late", last & (F.col("doc_id") >= 400))
    docs = docs.select(
        "doc_id",
        F.when(poor | F.col("late"), F.repeat(F.lit("BUY!! "), 30)).otherwise("one plain line about rivers and old stone bridges").alias("text"),
        F.lit("en").alias("lang"),
        F.when(F.col("late"), "outlet").when(poor, "mill").otherwise("press").alias("source"),
        F.lit(100).cast("long").alias("n_chars"),
    )
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    model = fit_quality(docs, labels)
    plain = docs.where("doc_id = 1")
    outlet, unknown = (quality_report(plain.withColumn("source", F.lit(s)), model).first()["score"] for s in ("outlet", "gazette"))
    assert outlet < unknown - 0.01
