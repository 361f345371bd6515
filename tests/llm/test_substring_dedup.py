import hashlib
import random
import re

from pyspark.sql import functions as F

from orderlens.llm.substring_dedup import passage_report, remove_repeated_passages


def plain_result(texts, window):
    """Every window of every document against the smallest id that holds it."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, ws in words.items():
        gone = set()
        for k in range(len(ws) - window + 1):
            if first[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = " ".join(w for k, w in enumerate(ws) if k not in gone)
        out[i] = (len(ws), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def make_texts(rng, count):
    """Made-up texts that share passages of many lengths, with edits, repeats inside and whole copies."""
    word = lambda: rng.choice("abcdéfgh") + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (9, 10, 11, 19, 20, 21, 45, 130)]
    texts = {0: None, 1: "", 2: " \n", 3: "x " * 30, 4: "x " * 9, 5: "x " * 500, 6: "a b " * 200}
    for i in range(len(texts), count):
        words = []
        for _ in range(rng.randrange(7)):
            part = list(rng.choice(passages))
            if rng.random() < 0.3:
                part[rng.randrange(len(part))] = word()
            if rng.random() < 0.3:
                part = part[rng.randrange(5) :]
            words += part + [word() for _ in range(rng.choice([0, 1, 12]))]
        texts[i] = rng.choice([" ", "\n", " \t"]).join(words)
    texts[count] = texts[count - 1]
    return texts


def test_matches_plain_rule(spark, docs_of):
    texts = make_texts(random.Random(4), 150)
    docs = docs_of(list(texts.items()))
    for window in (10, 50):
        rows = passage_report(docs, window).collect()
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in rows}
        assert found == plain_result(texts, window)


def test_odd_rows(spark, docs_of):
    text = " ".join(map(str, range(60)))
    docs = docs_of([(1, text), (1, text), (None, text), (2, text), (2, "short")]).withColumn("window", F.lit(1))
    out = [(r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(docs.withColumn("first", F.lit(1))).collect()]
    assert sorted(out, key=str) == sorted([(None, 0), (1, 60), (1, 60), (2, 60), (2, 0)], key=str)
    assert remove_repeated_passages(docs.limit(0)).collect() == []
