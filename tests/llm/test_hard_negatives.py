import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import hard_negatives
from orderlens.llm.hard_negatives import Rows, score_bounds, spread_directions

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_result(rows, step, scale=256):
    """All products, row by row."""
    usable = [(i, v, x) for i, v, x in rows if None not in (i, v, x) and all(c is not None and math.isfinite(c) for c in v)]
    whole = [(i, [math.floor(scale * c) for c in v], x) for i, v, x in usable]
    out = []
    for place, (anchor, a, label) in enumerate(whole):
        if anchor % step:
            continue
        others = [r for k, r in enumerate(whole) if k != place]
        scored = sorted((-sum(p * q for p, q in zip(a, b, strict=False)), i, x) for i, b, x in others)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(-s, i) for s, i, x in scored if x != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(anchor, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(fitting[:5])]
    return sorted(out)


def found(spark, rows, step):
    rows = [(i, v and [x if x is None else float(x) for x in v], label) for i, v, label in rows]
    frame = spark.createDataFrame(rows, SCHEMA).withColumn("length", F.lit("x")).withColumn("row", F.lit(1))
    return sorted(map(tuple, hard_negatives.hard_negatives(frame, F.col("vec_id") % step == 0).collect()))


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(hard_negatives, "PAIRS", 400)
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(400):
        near = rng.choice(centres)
        rows.append((i, [round((c + rng.gauss(0, 0.4)) * rng.choice([1, 1, 3]) * 8) / 8 for c in near], rng.randrange(3)))
    rows += [(1000 + i, [1.0, 0.5, 0, 0, 0, 0], i % 2) for i in range(60)]
    rows += [(2000, None, 1), (2010, [1.0] * 6, None), (2020, [None] * 6, 1), (2030, [float("nan")] * 6, 1), (2040, [float("inf")] * 6, 1)]
    rows += [(2050, [0.0] * 6, 1), (2060, [1.0, 2.0], 2), (2070, [], 0), (None, [1.0] * 6, 0)]
    rows += [(10, [2.0, 1.0, 0, 0, 0, 1.0], 1), rows[20], rows[20]]
    assert found(spark, rows, 10) == plain_result(rows, 10)


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(0, [1.0], 1), (1, [1.0], 2)], [(0, None, None)]])
def test_too_few_vectors_give_nothing(spark, rows):
    assert found(spark, rows, 10) == []


def test_large_numbers(spark):
    rows = [(0, [2.0**22, 1.0], 1), (1, [2.0**21, 3.0], 1), (2, [2.0**20 * 1.75, 0.5], 2), (3, [1.0, 1.0], 2)]
    assert found(spark, rows, 10) == plain_result(rows, 10) != []
    assert hard_negatives.whole_products(np.array([[2**40]]), np.array([[-(2**40)]]), 2.0**80).tolist() == [[-(2**63) + 1]]


def test_bounds_hold_and_exclude():
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(0, 1, (60, 5)), rng.normal(0, 0.05, (60, 5)) + [9, 0, 0, 0, 0]]) * 100 // 1
    directions = spread_directions(vectors, 4)
    length = np.sqrt((vectors**2).sum(axis=1))
    angles = np.arccos(np.clip(vectors @ directions.T / length[:, None], -1, 1))
    rows = Rows(np.arange(120), np.arange(120), np.zeros(120), vectors, length, angles)
    least, most = score_bounds(rows, rows)
    scores = vectors @ vectors.T
    assert (least <= scores).all() and (scores <= most).all()
    tight = (most - least) / np.multiply.outer(length, length)
    assert tight[60:, 60:].max() < 0.2
