"""Hard negatives: the vectors most like an anchor that carry another label.

Each vector is stored with its angles to a few reference directions. Two
vectors whose angles to one direction are ``a`` and ``b`` lie at least
``|a - b|`` and at most ``a + b`` apart, which bounds their cosine and, times
their lengths, their product. A vector is scored against an anchor only where
this interval, widened for rounding, meets the scores that the anchor still
looks for.

Anchors are taken in blocks of bounded size. A block is sent to all tasks,
which read the stored vectors once and keep the best of each anchor, so that
no vector is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import save
from orderlens.sources.sinks import run_folder, write_table

#: Reference directions, and the most bytes of sampled vectors they are chosen from.
DIRECTIONS = 8
SAMPLE_BYTES = 4 << 20
#: The most bytes of anchor vectors that one pass over all vectors compares.
BLOCK_BYTES = 8 << 20
#: Pairs of vectors compared at a time.
PAIRS = 1 << 21
_REFINEMENTS = 5

_LEAST, _MOST = -(2**63) + 1, 2**63 - 1
_STORED = "row long, vec_id long, label long, vector array<long>, length double, angles array<double>"
_FOUND = "slot long, vec_id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class Rows(NamedTuple):
    """Stored vectors as arrays with one entry, or one line, per vector."""

    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    vector: np.ndarray
    length: np.ndarray
    angles: np.ndarray

    def take(self, places: np.ndarray) -> Rows:
        return Rows(*[part[places] for part in self])


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    """Lists as the lines of a matrix; short ones end in zeros."""
    values, lengths = lists.flatten().to_numpy(zero_copy_only=False), lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), size), dtype=values.dtype)
    out[np.arange(size) < lengths[:, None]] = values
    return out


def _rows(table: pa.RecordBatch | pa.Table, size: int, directions: int) -> Rows:
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in table.columns]
    row, vec_id, label, vector, length, angles = columns
    plain = [c.to_numpy(zero_copy_only=False) for c in (row, vec_id, label)]
    return Rows(*plain, _matrix(vector, size), length.to_numpy(zero_copy_only=False), _matrix(angles, directions))


def spread_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors in the middle of groups of ``sample``, as bounds are tight near a direction.

    Starts from vectors that lie far from each other.
    """
    lengths = np.sqrt((sample**2).sum(axis=1))
    units = sample[lengths > 0] / lengths[lengths > 0][:, None]
    chosen: list[np.ndarray] = []
    nearest = np.full(len(units), -1.0)
    while len(chosen) < count and len(units):
        place = int(nearest.argmin())
        if chosen and nearest[place] > 1 - 1e-9:
            break
        chosen.append(units[place])
        nearest = np.maximum(nearest, units @ units[place])
    directions = np.array(chosen).reshape(len(chosen), sample.shape[1])
    for _ in range(_REFINEMENTS if len(units) else 0):
        group = (units @ directions.T).argmax(axis=1)
        sums = np.stack([units[group == k].sum(axis=0) for k in range(len(directions))])
        size = np.sqrt((sums**2).sum(axis=1))[:, None]
        directions = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), directions)
    return directions


def _with_angles(directions: np.ndarray, size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), size).astype(np.float64)
            length = np.sqrt((vectors**2).sum(axis=1))
            cosines = vectors @ directions.T / np.where(length > 0, length, 1)[:, None]
            angles = np.arccos(np.clip(cosines, -1, 1))
            ends = np.arange(len(vectors) + 1, dtype=np.int32) * len(directions)
            parts = [*batch.columns, pa.array(length), pa.ListArray.from_arrays(ends, angles.ravel())]
            yield pa.RecordBatch.from_arrays(parts, names=["row", "vec_id", "label", "vector", "length", "angles"])

    return add


def score_bounds(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest product that each vector of ``a`` can have with each of ``b``."""
    most, least = np.ones((len(a.row), len(b.row))), -np.ones((len(a.row), len(b.row)))
    for k in range(a.angles.shape[1]):
        level = np.multiply.outer(np.cos(a.angles[:, k]), np.cos(b.angles[:, k]))
        across = np.multiply.outer(np.sin(a.angles[:, k]), np.sin(b.angles[:, k]))
        np.minimum(most, level + across, out=most)
        np.maximum(least, level - across, out=least)
    reach = np.multiply.outer(a.length, b.length)
    slack = reach * 1e-6 + 1e-6
    return least * reach - slack, most * reach + slack


def whole_products(a: np.ndarray, b: np.ndarray, reach: float) -> np.ndarray:
    """Exact products of integer vectors whose lengths multiply to at most ``reach``.

    Products beyond 64 bits are held at the ends of that range.
    """
    if reach < 2.0**53:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    if reach < 2.0**62:
        return a @ b.T
    return np.clip(a.astype(object) @ b.astype(object).T, _LEAST, _MOST).astype(np.int64)


def _first(found: np.ndarray, count: int) -> np.ndarray:
    """Of lines ``slot, score, vec_id`` the first ``count`` of each slot, by falling score, then id."""
    found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
    starts = np.flatnonzero(np.diff(found[:, 0], prepend=_LEAST))
    rank = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
    return found[rank < count]


def _meetings(anchors: Rows, rows: Rows, same_label: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the anchors and rows to compare with each other, a bounded number of pairs at a time."""
    groups = [(np.arange(len(anchors.row)), np.arange(len(rows.row)))]
    if same_label:
        shared = np.intersect1d(anchors.label, rows.label)
        groups = [(np.flatnonzero(anchors.label == x), np.flatnonzero(rows.label == x)) for x in shared.tolist()]
    for left, right in groups:
        step = max(1, PAIRS // len(left))
        for start in range(0, len(right), step):
            yield left, right[start : start + step]


class Search(NamedTuple):
    """What a block of anchors looks for: per anchor some windows ``low <= score <= high``, each a slot."""

    anchors: Rows
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    count: int

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best vectors of every slot among one task's vectors."""
        windows = self.low.shape[1]
        found = np.empty((0, 3), dtype=np.int64)
        low = self.low.copy()
        for batch in batches:
            rows = _rows(batch, self.anchors.vector.shape[1], self.anchors.angles.shape[1])
            for left, right in _meetings(self.anchors, rows, self.same_label):
                new = self._compare(left, rows.take(right), low)
                found = _first(np.concatenate([found, *new]), self.count)
                # A full slot only takes what is at least as good as its last entry.
                last = np.flatnonzero(np.diff(found[:, 0], append=_MOST))
                sizes = np.diff(last, prepend=-1)
                full = last[sizes == self.count]
                slots = found[full, 0]
                low[slots // windows, slots % windows] = found[full, 1]
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array(found[:, k]) for k in (0, 2, 1)], names=["slot", "vec_id", "score"])

    def _compare(self, left: np.ndarray, rows: Rows, low: np.ndarray) -> list[np.ndarray]:
        anchors, low, high = self.anchors.take(left), low[left], self.high[left]
        least, most = score_bounds(anchors, rows)
        wanted = (anchors.row[:, None] != rows.row) & ((anchors.label[:, None] == rows.label) == self.same_label)
        open_to = low <= high
        floor = np.where(open_to, low, _MOST).min(axis=1).astype(np.float64)
        top = np.where(open_to, high, _LEAST).max(axis=1).astype(np.float64)
        wanted &= (most >= floor[:, None]) & (least <= top[:, None])
        a, b = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        if not len(a):
            return []
        wanted = wanted[np.ix_(a, b)]
        reach = float(anchors.length[a].max() * rows.length[b].max())
        scores = whole_products(anchors.vector[a], rows.vector[b], reach)
        out = []
        for w in range(low.shape[1]):
            fits = wanted & (scores >= low[a, w][:, None]) & (scores <= high[a, w][:, None])
            if fits.shape[1] > self.count:
                kept = np.where(fits, scores, _LEAST)
                fits &= scores >= np.partition(kept, -self.count, axis=1)[:, -self.count][:, None]
            i, j = np.nonzero(fits)
            out.append(np.stack([left[a[i]] * low.shape[1] + w, scores[i, j], rows.vec_id[b[j]]], axis=1))
        return out


def _best(stored: DataFrame, search: Search) -> DataFrame:
    """``slot, vec_id, score, rank`` of the best vectors of every slot among all vectors."""
    shared = stored.sparkSession.sparkContext.broadcast(search)
    found = stored.mapInArrow(lambda batches: shared.value.run(batches), _FOUND)
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= search.count)


def _store(vectors: DataFrame, scale: int) -> tuple[DataFrame, int, int]:
    """The usable vectors with their angles, their largest size and the number of directions."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd
    whole = vectors.where(usable).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.transform(x, lambda v: F.floor(v * scale)).alias("vector"),
    )
    size = whole.agg(F.max(F.size("vector"))).collect()[0][0] or 0
    sampled = whole.select("vector").orderBy(F.xxhash64("vec_id", "vector")).limit(max(DIRECTIONS, SAMPLE_BYTES // (8 * size + 8)))
    sample = _matrix(sampled.toArrow().column("vector").combine_chunks(), size).astype(np.float64)
    directions = spread_directions(sample, DIRECTIONS)
    return save(whole.mapInArrow(_with_angles(directions, size), _STORED), "angles"), size, len(directions)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``;
    ``is_anchor`` chooses the anchors by ``vec_id``. A score is the product
    with the anchor after each component ``x`` became ``floor(scale * x)``.
    An anchor's positives are the ``positives`` best other vectors of its
    label. Each gets the ``negatives`` best vectors of other labels that score
    between ``least_percent`` percent of its score and its score. Ties go to the smaller id.

    Rows with a null in any of the three columns, or with a null, infinite or
    undefined component, take no part. Every row that repeats an id is a vector
    of its own. Short vectors count as if they ended in zeros. Other columns are ignored.
    """
    spark = vectors.sparkSession
    stored, size, directions = _store(vectors, scale)
    anchors = stored.where(is_anchor)
    # Blocks are half full on average, so that an uneven deal stays within the bound.
    per_block = max(1, BLOCK_BYTES // (2 * (8 * size + 8)))
    blocks = -(-anchors.count() // per_block)
    target = run_folder(spark, "hard_negatives")
    for number in range(blocks):
        chosen = anchors.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number)
        block = _rows(chosen.toArrow(), size, directions)
        if len(block.row):
            found = _block_negatives(spark, stored, block, positives, negatives, least_percent)
            write_table(found, target, "append")
    return spark.read.schema(RESULT).parquet(target) if blocks else spark.createDataFrame([], RESULT)


def _block_negatives(
    spark: SparkSession, stored: DataFrame, anchors: Rows, positives: int, negatives: int, least_percent: int
) -> DataFrame:
    """The hard negatives of one block of anchors, in two passes over all vectors."""
    anything = np.full((len(anchors.row), 1), _LEAST), np.full((len(anchors.row), 1), _MOST)
    best = _best(stored, Search(anchors, *anything, same_label=True, count=positives)).collect()
    low, high = np.full((len(anchors.row), positives), _MOST), np.full((len(anchors.row), positives), _LEAST)
    pairs = []
    for r in best:
        low[r["slot"], r["rank"] - 1] = -(-least_percent * r["score"] // 100)
        high[r["slot"], r["rank"] - 1] = r["score"]
        pairs.append((r["slot"] * positives + r["rank"] - 1, int(anchors.vec_id[r["slot"]]), r["vec_id"], r["score"]))
    named = spark.createDataFrame(pairs, "slot long, anchor_id long, positive_id long, positive_score long")
    found = _best(stored, Search(anchors, low, high, same_label=False, count=negatives))
    return found.join(F.broadcast(named), "slot").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
