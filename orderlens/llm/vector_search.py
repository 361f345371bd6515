"""Exact search for the vectors with the largest inner products.

Vectors are grouped into bands of similar length, and large bands into parts.
Every query is first compared with the longest vectors of all: its k-th best
score there is one that other vectors must reach. Divided by the lengths of
query and band, it is the cosine that a vector of the band needs. No vector
reaches one above 1, so the query skips such bands. Within a band a high threshold prunes by
coordinates (a close vector must be close in the query's largest ones), a low
one by length alone. What is left is verified by exact products.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import save

TOP = 20
#: Bands per doubling of the length.
BANDS = 8
#: Vectors of a band that one task compares with up to about ``SHARE_ROWS`` queries.
PART_ROWS = 8192
SHARE_ROWS = 65_536
#: The longest vectors, which give every query its first bound.
OPENING_ROWS = 4096
#: Queries whose products are held in memory at once.
STEP_ROWS = 256
#: From this cosine threshold on, coordinates are compared before whole vectors.
COORDINATE_FROM = 0.8
COORDINATES = 4
_EXACT = 2.0**53
_VECTOR = "row long, vec_id long, vector array<long>, length double"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """``vec_id, vector, length`` with each component ``x`` as ``floor(scale * x)``.

    Vectors that are null or hold null, infinite or undefined components are left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    scaled = vectors.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v)
    return scaled.withColumn("length", F.sqrt(squares))


def _products(queries: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
    """Exact integer products: by floating point where all sums stay exact, else by integers.

    Components that the shorter vectors lack count as zero.
    """
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    if longest < _EXACT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


def _best(scores: np.ndarray, ids: np.ndarray, top: int) -> np.ndarray:
    """Places of the highest scores, ties to the smaller id."""
    if len(scores) > top:
        places = np.flatnonzero(scores >= np.partition(scores, -top)[-top])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))][:top]


def _may_reach(query: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, length: float, bound: float) -> np.ndarray:
    """Places of a bucket's vectors that could score ``bound`` or more."""
    places = np.flatnonzero(lengths * length >= bound * (1 - 1e-9) - 1e-6)
    if not len(places) or length == 0 or bound < COORDINATE_FROM * length * lengths[places[0]]:
        return places
    # Largest coordinates of the query: what they give, and the most that all others can add.
    chosen = np.argsort(-np.abs(query[: vectors.shape[1]]))[:COORDINATES]
    part = vectors[np.ix_(places, chosen)].astype(np.float64)
    rest_query = np.sqrt(max(0.0, length**2 - float((query[chosen].astype(np.float64) ** 2).sum())))
    rest = np.sqrt(np.maximum(0.0, lengths[places] ** 2 - (part**2).sum(axis=1)))
    reach = part @ query[chosen].astype(np.float64) + rest_query * rest
    return places[reach >= bound * (1 - 1e-9) - 1e-6]


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, ids, vectors (short ones filled up with zeros) and lengths."""
    sizes = rows["vector"].map(len).to_numpy()
    vectors = np.zeros((len(rows), sizes.max(initial=0)), dtype=np.int64)
    vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.concatenate([*rows["vector"], np.zeros(0, dtype=np.int64)])
    return rows["row"].to_numpy(), rows["vec_id"].to_numpy(), vectors, rows["length"].to_numpy()


def _steps(queries: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (queries.iloc[i : i + STEP_ROWS] for i in range(0, len(queries), STEP_ROWS))


def _first_bounds(longest: pd.DataFrame, top: int):
    """Adds to each query the ``top``-th best of its products with the longest vectors, if there are so many."""

    def bound(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, _, vectors, lengths = _arrays(longest)
        for frame in frames:
            for queries in _steps(frame):
                q_rows, _, q_vectors, q_lengths = _arrays(queries)
                scores = _products(q_vectors, vectors, q_lengths.max() * lengths.max()).astype(np.float64)
                scores[q_rows[:, None] == rows] = -np.inf
                reached = np.partition(scores, -top, axis=1)[:, -top] if len(rows) >= top else -np.inf
                yield queries.assign(bound=reached)

    return bound


def _matches(queries: pd.DataFrame, bucket: tuple[np.ndarray, ...], top: int) -> Iterator[pd.DataFrame]:
    """The best vectors of one bucket for each query that they can matter to."""
    rows, ids, vectors, lengths = bucket
    q_rows, q_ids, q_vectors, q_lengths = _arrays(queries)
    limits = queries["bound"].to_numpy()
    keep = [_may_reach(q, vectors, lengths, length, limit) for q, length, limit in zip(q_vectors, q_lengths, limits, strict=True)]
    longest = q_lengths.max() * lengths.max()
    wide = [i for i, places in enumerate(keep) if len(places) > len(ids) // 4]
    together = dict(zip(wide, _products(q_vectors[wide], vectors, longest), strict=True))
    for i, places in enumerate(keep):
        places = places[rows[places] != q_rows[i]]
        scores = together[i][places] if i in together else _products(q_vectors[i : i + 1], vectors[places], longest)[0]
        reached = scores >= limits[i]
        places, scores = places[reached], scores[reached]
        best = _best(scores, ids[places], top)
        if len(best):
            yield pd.DataFrame({"row": q_rows[i], "query_id": q_ids[i], "vec_id": ids[places][best], "score": scores[best]})


def _search(top: int):
    """Reads buckets one after the other, each followed by its queries."""

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, members, bucket = None, [], None
        for frame in frames:
            for key, rows in frame.groupby(["band", "part", "share"], sort=False):
                if key != current:
                    current, members, bucket = key, [], None
                asks = rows["asks"].to_numpy()
                if not asks.all():
                    members.append(rows[~asks])
                if asks.any() and members:
                    bucket = bucket or _arrays(pd.concat(members))
                    found = [f for step in _steps(rows[asks]) for f in _matches(step, bucket, top)]
                    if found:
                        yield pd.concat(found)

    return search


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``top`` highest products with all other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the
    queries by ``vec_id``. Components are scaled and rounded down first (see
    ``whole_vectors``). Ties go to the smaller id. A query has fewer results if
    there are fewer other vectors. Rows that repeat an id are vectors, and
    queries, of their own. Of vectors of different sizes, the components that
    the shorter one lacks count as zero. Other columns are ignored.
    """
    # Lengths of one band differ by less than a tenth, and numbers have few doublings, so there are few bands.
    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * BANDS)).otherwise(-1).cast("int")
    numbered = whole_vectors(vectors, scale).select(F.monotonically_increasing_id().alias("row"), "*", band.alias("band"))
    rows = save(numbered, "whole_vectors")
    bands = rows.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int").alias("parts"), F.max("length").alias("longest")).collect()
    if not bands:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    first = rows.select("row", "length").orderBy(F.desc("length"), "row").limit(OPENING_ROWS).select("row")
    longest = rows.drop("band").join(F.broadcast(first), "row").toPandas()  # at most ``OPENING_ROWS`` vectors
    asking = rows.where(is_query).drop("band").mapInPandas(_first_bounds(longest, top), f"{_VECTOR}, bound double")
    queries = save(asking, "vector_queries")
    shares = max(1, -(-queries.count() // SHARE_ROWS))

    table = F.array(*[F.struct(F.lit(b["band"]).alias("band"), F.lit(b["parts"]).alias("parts"), F.lit(b["longest"]).alias("longest")) for b in bands])
    within_reach = F.filter(table, lambda b: b["longest"] * F.col("length") >= F.col("bound") * (1 - 1e-9) - 1e-6)
    asked = (
        queries.withColumn("b", F.explode(within_reach))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("b.parts") - 1)))
        .select("b.band", "part", F.pmod(F.xxhash64("row"), F.lit(shares)).cast("int").alias("share"), F.lit(True).alias("asks"), *queries.columns)
    )
    parts = F.element_at(F.create_map(*[F.lit(x) for b in bands for x in (b["band"], b["parts"])]), F.col("band"))
    held = rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).select(
        "band", F.pmod(F.xxhash64("row"), parts).cast("int").alias("part"), "share", F.lit(False).alias("asks"), "row", "vec_id", "vector", "length",
        F.lit(None).cast("double").alias("bound"),
    )
    cell = ["band", "part", "share"]
    cells = sum(b["parts"] for b in bands) * shares
    met = held.unionByName(asked).repartition(min(2 * cells, 100_000), *cell).sortWithinPartitions(*cell, "asks")
    found = met.mapInPandas(_search(top), "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
