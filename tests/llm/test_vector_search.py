import math
import random

from pyspark.sql import functions as F

from orderlens.llm import vector_search
from orderlens.llm.vector_search import top_products


def plain_result(rows, top):
    whole = {i: [math.floor(64 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q, a in whole.items():
        if q % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole.items() if i != q)
            out |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scored[:top])}
    return out


def vectors_of(spark, rows):
    floats = [(i, v and [x if x is None else float(x) for x in v]) for i, v in rows]
    return spark.createDataFrame(floats, "vec_id long, embedding array<float>")


def test_matches_all_products(spark, monkeypatch):
    for name, size in (("PART_ROWS", 60), ("SHARE_ROWS", 7), ("OPENING_ROWS", 50), ("STEP_ROWS", 3)):
        monkeypatch.setattr(vector_search, name, size)
    rng = random.Random(9)
    rows = []
    for i in range(600):
        size = rng.choice([0.01, 1, 1, 8])
        rows.append((i, [round(rng.gauss(0, 1) * size * 4) / 4 for _ in range(6)]))
    rows[40] = (40, [0.0] * 6)
    rows += [(1000 + i, [50.0, 0.25, 0, 0, 0, 0]) for i in range(70)] + [(2000, None), (2020, [1.0, None, 0, 0, 0, 0])]
    rows += [(2040, [float("nan")] + [0.0] * 5), (2060, [float("inf")] + [0.0] * 5)]
    found = top_products(vectors_of(spark, rows), F.col("vec_id") % 20 == 0).collect()
    assert {tuple(r) for r in found} == plain_result(rows, 20)


def test_few_rows_large_numbers_and_empty(spark):
    rows = [(0, [2.0**24, 1.0]), (1, [2.0**25, 3.0]), (2, [-1.0, 0.5])]
    found = top_products(vectors_of(spark, rows).withColumn("length", F.lit("x")), F.col("vec_id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == plain_result(rows, 20)
    assert top_products(vectors_of(spark, rows[:1]), F.col("vec_id") % 20 == 0).collect() == []
    assert top_products(vectors_of(spark, []), F.col("vec_id") % 20 == 0).collect() == []


def test_repeated_ids_and_other_sizes(spark):
    """Each row counts by itself; components that a vector lacks count as zero."""
    rows = [(0, [1.0, 0.0]), (0, [2.0, 1.0]), (1, [1.0]), (1, [3.0]), (2, [0.0, 1.0, 9.0]), (3, [])]
    expected = []
    for i, (q, a) in enumerate(rows):
        if q == 0:
            scores = [(-sum(int(64 * x) * int(64 * y) for x, y in zip(a, b, strict=False)), v) for j, (v, b) in enumerate(rows) if j != i]
            expected += [(q, k + 1, v, -s) for k, (s, v) in enumerate(sorted(scores)[:4])]
    found = top_products(vectors_of(spark, rows), F.col("vec_id") == 0, top=4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
