from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlens.llm.mixing import mix_sources, source_rates


def test_shares_reach_targets_and_reruns_agree(spark):
    # Made-up rows: source "a" has nine tenths of the text.
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("x"), F.lit(99)).alias("text"),
        F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("source"),
    )
    mixed = mix_sources(docs, {"a": 1.0, "b": 3.0})
    rows = [(r["doc_id"], r["source"], r["repetition"]) for r in mixed.collect()]
    counts = Counter(s for _, s, _ in rows)
    assert abs(counts["b"] / len(rows) - 0.75) < 0.03
    assert abs(len(rows) - 6000) < 500
    assert Counter(rows) == Counter((r["doc_id"], r["source"], r["repetition"]) for r in mixed.collect())
    assert [r[0] for r in rows] != sorted(r[0] for r in rows)
    # Repetitions of a document count up from 1, and their spread is that of a Poisson draw.
    times = defaultdict(list)
    for i, _, k in rows:
        times[i].append(k)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in times.values())
    b = [len(times.get(i, [])) for i in range(0, 6000, 10)]
    mean = sum(b) / len(b)
    assert abs(mean - 7.5) < 0.5 and abs(sum((x - mean) ** 2 for x in b) / len(b) - 7.5) < 1.6


def test_large_rates_use_several_draws(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("abc").alias("text"), F.when(F.col("id") < 10, "s").otherwise("l").alias("source")
    )
    counts = Counter(r["source"] for r in mix_sources(docs).collect())
    assert 850 < counts["s"] < 1150 and 850 < counts["l"] < 1150


def test_nulls_unnamed_sources_clashes_and_empty(spark, docs_of):
    docs = docs_of([(1, None, None, None, None), (None, "x", "en", "s", 1), (2, "", "en", "t", 0), (2, "", "en", "t", 0)])
    assert {r["source"] for r in source_rates(docs).collect()} == {None, "s", "t"}
    clashing = docs.withColumn("repetition", F.lit("mine")).withColumn("rate", F.lit(1))
    assert mix_sources(clashing).columns == [*clashing.columns, "_repetition"]
    assert {r["source"] for r in mix_sources(docs, {"t": 1.0}).collect()} <= {"t"}
    assert mix_sources(docs.limit(0)).collect() == []
