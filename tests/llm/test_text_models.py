"""Toxicity and language models: held-out accuracy and odd rows on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.language_id import best_path, fit_languages, identify_languages
from orderlens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity


def test_toxic_words_are_learned_and_located(spark, docs_of):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("aeiourstln") for _ in range(5))
    rows = []
    for i in range(600):
        words = [word() for _ in range(40)]
        if i % 4 == 0:
            for _ in range(2):
                words[rng.randrange(40)] = rng.choice(["grumpx", "zorkly", "vexq" + word()])  # invented insults
        rows.append((i, " ".join(words)))
    docs = docs_of(rows)
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels)
    found = [r for r in toxicity(docs, model).collect() if r["doc_id"] >= 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in found) >= 0.97 * len(found)
    texts = dict(rows)
    spans = [texts[r["doc_id"]][a:b] for r in found for a, b in zip(r["toxic_starts"], r["toxic_ends"], strict=True)]
    assert sum(s.startswith(("grumpx", "zorkly", "vexq")) for s in spans) >= 0.9 * len(spans) > 50
    odd = docs_of([(1, None), (1, ""), (None, "grumpx"), (2, "a " * 30_000)]).withColumn("score", F.lit("x"))
    scores = toxicity(odd, model).collect()
    assert len(scores) == 4 and all(0 <= r["score"] <= 1 for r in scores)
    assert toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels.limit(0))).collect() == []


def test_marginals_equal_trying_all_labellings():
    from itertools import product

    rng = np.random.default_rng(2)
    lengths, evidence = np.array([5, 1, 3]), np.maximum(rng.normal(size=9), 0) * 2
    model = ToxicityModel({}, np.array([0.9, 0.4, 0.3, -1.0]), rng.normal(size=(2, 2)), np.zeros(4))
    expected, first = [], 0
    for n in lengths.tolist():
        part = np.concatenate([[0.0], evidence[first : first + n], [0.0]])
        word = [0.9 * part[i] + 0.4 * max(part[i - 1], part[i + 1]) + 0.3 * (part[i] > 0) - 1 for i in range(1, n + 1)]
        paths = list(product((0, 1), repeat=n))
        value = [np.exp(sum(w * s for w, s in zip(word, p, strict=True)) + sum(model.transition[m] for m in zip(p, p[1:], strict=False))) for p in paths]
        expected += [sum(v for v, p in zip(value, paths, strict=True) if p[i]) / sum(value) for i in range(n)]
        first += n
    assert np.allclose(model.marginals(evidence, lengths), expected)


def test_languages_and_mixed_texts(spark, docs_of):
    rng = random.Random(8)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "eit"], "cc": ["да", "но", "ли"]}
    make = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, make(lang, 20), lang, "s", 1) for i, lang in enumerate(sorted(parts) * 40)]
    model = fit_languages(docs_of(rows[:60] + [(900, "x", None, None, None)]))
    found = {r["doc_id"]: r["lang_pred"] for r in identify_languages(docs_of(rows[60:]), model).collect()}
    assert found == {r[0]: r[2] for r in rows[60:]}
    first, second = make("aa", 12), make("bb", 6)
    odd = docs_of([(1, f"{first}. {second}!"), (2, None), (3, " 12 !"), (3, "")]).withColumn("spans", F.lit(1))
    result = identify_languages(odd, model).collect()
    assert [(s["lang"], s["start"], s["end"]) for s in result[0]["spans"]] == [
        ("aa", 0, len(first)), ("bb", len(first) + 2, len(first) + 2 + len(second)),
    ]
    assert [(r["lang_pred"], r["score"]) for r in result[1:]] == [("und", 0.0)] * 3
    assert identify_languages(odd.limit(0), fit_languages(odd.limit(0))).collect() == []


def test_best_path_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(3)
    lengths = np.array([4, 1, 6, 4])
    scores = rng.normal(size=(15, 3)) * 2
    path = best_path(scores, lengths, 1.5)
    value = lambda s, p: sum(s[i, c] for i, c in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:], strict=False))
    first = 0
    for n in lengths:
        part = scores[first : first + n]
        assert np.isclose(value(part, path[first : first + n]), max(value(part, p) for p in product(range(3), repeat=int(n))))
        first += n
