import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.line_dedup import LineIndex, drop_repeated_lines, line_report


def plain_result(texts, min_chars=40, min_documents=5):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\r\x0b\x0c"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = []
        for line in lines:
            found = holders[key(line)]
            if len(key(line)) < min_chars or len(found) < min_documents or i == max(found):
                kept.append(line)
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_matches_plain_rule(spark, docs_of):
    rng = random.Random(2)
    # Made-up lines of 39 to 41 characters and others, in several spellings.
    common = ["é" * 40, "É" * 40, "a" * 39, "b" * 40, "C" * 41, "", "short", "tail " * 20, " " + "d" * 39]
    texts = {0: None, 1: "", 2: "\n\n", 3: "\n".join(["b" * 40] * 3)}
    for i in range(4, 80):
        lines = [rng.choice(common) for _ in range(rng.randrange(6))] + [f"own line number {i} " * 4]
        rng.shuffle(lines)
        texts[i] = "\n".join(rng.choice(["{}", " {}\t", "{}\r"]).format(rng.choice([str, str.upper])(x)) for x in lines)
    texts[80] = "\n".join([f"line {k} of a very long document, and so on" for k in range(30_000)] + ["b" * 40])
    rows = line_report(docs_of(list(texts.items()))).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept_sha256"]) for r in rows} == plain_result(texts)
    assert sum(r["n_dropped"] for r in rows) > 50


def test_index_numbers_lines_without_gaps():
    keys = np.random.default_rng(1).integers(0, 2**63, 50_000, dtype=np.uint64)
    index = LineIndex.build(keys, [keys.copy()])
    assert sorted(index.number(keys)) == list(range(len(keys)))
    assert (index.values[0][index.number(keys)] == keys).all()
    others = keys + np.uint64(1)
    numbers = index.number(others)
    assert not (index.values[0][numbers[numbers >= 0]] == others[numbers >= 0]).any()


def test_odd_rows(spark, docs_of):
    line = "a line that is long enough to be looked at"
    docs = docs_of([(i, line) for i in (1, 2, 3, 4, 4, None)] + [(4, "other")]).withColumn("n_lines", F.lit("old"))
    docs = docs.withColumn("position", F.lit(1)).withColumn("shard", F.lit(1))
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_dropped"]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in out.collect()) == [
        (0, ""), (1, ""), (2, ""), (3, ""), (4, line), (4, line), (4, "other"),
    ]
    assert drop_repeated_lines(docs.limit(0)).collect() == []
