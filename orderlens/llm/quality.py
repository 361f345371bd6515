"""Text quality by co-training on two views of a document.

One classifier sees what the text is like, the other only the page's metadata.
Both start from the labelled documents. In each round, either one labels the
unlabelled documents of which it is sure, and the other learns from these too.
In the end both are calibrated on the labelled documents and combined.

All unlabelled documents take part. Their features are written once; each
Newton step is a pass over these that returns one matrix of sums per task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import fresh_name, hash_sample, save

#: Documents whose labels the classifiers learn from, at most; all others count as unlabelled.
LABELLED = 8_000
ROUNDS = 3
NEWTON_STEPS = 20
RIDGE = 0.1
#: Chance from which on a classifier is sure of a label.
SURE = 0.97
#: Documents whose chance to be good is below this are rejected.
KEEP_FROM = 0.3
_SYMBOLS = "!?#$%&*|<>{}=_~^"
_BUCKETS = 32  # sources and languages are hashed to so many columns each


def content_view(text: str | None) -> list[float]:
    """Shares of repeated, upper-case, short and long words, and of symbols, in a text."""
    words = (text or "").split()
    n = max(1, len(words))
    symbols = sum(map((text or "").count, _SYMBOLS)) / n
    repeats = sum(map(str.__eq__, words, words[1:])) / n
    shouted = sum(map(str.isupper, words)) / n
    different = len(set(words)) / n
    length = sum(map(len, words)) / n
    shares = [min(symbols, 2.0), repeats, shouted]
    return [*shares, *(s**0.5 for s in shares), different, min(length, 30.0) / 10, min(np.log1p(len(words)), 12.0) / 10]


def metadata_view(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """Columns of the hashed source and language, the size that the page states, and whether it states one."""
    columns = [zlib.crc32(f"{source}".encode()) % _BUCKETS, _BUCKETS + zlib.crc32(f"{lang}".encode()) % _BUCKETS]
    known = n_chars is not None and n_chars == n_chars and n_chars >= 0
    return [*map(float, columns), float(np.log1p(n_chars)) / 10 if known else 0.0, float(known)]


_CONTENT = len(content_view(""))
_METADATA = 2 * _BUCKETS + 2


def _views(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both views of rows that hold ``content_view`` and ``metadata_view``, with a column for each hashed value."""
    features = features.reshape(-1, _CONTENT + 4)
    stated = features[:, _CONTENT:]
    metadata = np.zeros((len(features), _METADATA))
    np.put_along_axis(metadata, stated[:, :2].astype(int), 1.0, axis=1)
    metadata[:, -2:] = stated[:, 2:]
    return features[:, :_CONTENT], metadata


@dataclass
class QualityModel:
    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray  # weights of both views' log odds, and a constant

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Chance of good quality."""
        return _chance(_odds_of_views(self, content, metadata), self.combined)


def _odds(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(features @ weights[:-1] + weights[-1], -30, 30)


def _chance(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-_odds(features, weights)))


def _odds_of_views(model: QualityModel, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
    return np.stack([_odds(content, model.content), _odds(metadata, model.metadata)], axis=1)


def _sums(parts: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray) -> np.ndarray:
    """Curvature, slope (last row) and loss (last corner) of logistic regressions at ``weights``.

    ``parts`` has features and labels of each regression, ``weights`` their
    weights in a row, each with its constant last. Sums of several sets of
    rows add up to those of all rows.
    """
    out = np.zeros((len(weights) + 1, len(weights) + 1))
    start = 0
    for features, good in parts:
        x = np.concatenate([features, np.ones((len(features), 1))], axis=1)
        own = slice(start, start + x.shape[1])
        odds = x @ weights[own]
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        out[own, own] = (x * (p * (1 - p))[:, None]).T @ x
        out[-1, own] = (good - p) @ x
        out[-1, -1] += np.sum(np.logaddexp(0, odds) - good * odds)
        start = own.stop
    return out


def _fit(sums: Callable[[np.ndarray], np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Weights of least loss by Newton steps from ``weights``; a step that makes the loss worse is halved."""
    tried, least, step = weights, np.inf, np.zeros(len(weights))
    for _ in range(NEWTON_STEPS):
        at = sums(tried)
        loss = at[-1, -1] + RIDGE / 2 * tried @ tried
        if loss <= least * (1 + 1e-9):
            weights, least = tried, loss
            step = np.linalg.solve(at[:-1, :-1] + RIDGE * np.eye(len(tried)), at[-1, :-1] - RIDGE * tried)
        else:
            step = step / 2
        tried = weights + step
        if np.abs(step).max() < 1e-3:
            return tried
    return weights


def _exchanged(features: np.ndarray, teachers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, the rows of whose label the other view is sure, and these labels."""
    content, metadata = _views(features)
    by_content = _chance(content, teachers[: _CONTENT + 1])
    by_metadata = _chance(metadata, teachers[_CONTENT + 1 :])
    for_content, for_metadata = np.abs(by_metadata - 0.5) > SURE - 0.5, np.abs(by_content - 0.5) > SURE - 0.5
    return [
        (content[for_content], by_metadata[for_content] > 0.5),
        (metadata[for_metadata], by_content[for_metadata] > 0.5),
    ]


def _sums_of_unlabelled(unlabelled: DataFrame, teachers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``_sums`` over all rows of ``unlabelled``, with the labels that each view's teacher gives the other."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(weights) + 1, len(weights) + 1))
        for batch in batches:
            features = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            total += _sums(_exchanged(features, teachers), weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    # Spark adds up the tasks' sums, so that the driver gets one matrix, however many tasks there are.
    parts = unlabelled.select("features").mapInArrow(add_up, "place long, part double")
    total = np.zeros((len(weights) + 1, len(weights) + 1))
    for row in parts.groupBy("place").agg(F.sum("part").alias("sum")).collect():
        total.flat[row["place"]] = row["sum"]
    return total


def co_train(features: np.ndarray, good: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Fit both views on labelled rows (``good``: 0 or 1) and on each other's sure labels of all ``unlabelled`` rows."""
    content, metadata = _views(features)
    labelled = [(content, good), (metadata, good)]
    weights = _fit(lambda w: _sums(labelled, w), np.zeros(_CONTENT + _METADATA + 2))
    for _ in range(ROUNDS):
        teachers = weights
        weights = _fit(lambda w, t=teachers: _sums(labelled, w) + _sums_of_unlabelled(unlabelled, t, w), teachers)
    model = QualityModel(weights[: _CONTENT + 1], weights[_CONTENT + 1 :], np.zeros(3))
    odds = _odds_of_views(model, content, metadata)
    model.combined = _fit(lambda w: _sums([(odds, good)], w), model.combined)
    return model


def _features() -> Column:
    """Both views of each row, as ``_views`` reads them."""

    @F.pandas_udf("array<double>")
    def features(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        rows = zip(text, source, lang, n_chars, strict=True)
        return pd.Series([content_view(t) + metadata_view(*m) for t, *m in rows], dtype=object)

    return features("text", "source", "lang", F.col("n_chars").cast("double"))


def fit_quality(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> QualityModel:
    """Learn from ``docs`` and the ``quality`` (0 or 1) that ``labels`` gives to some of them.

    The labels of up to ``labelled`` documents are used, chosen by a hash of
    their id; every other document takes part as an unlabelled one. Without
    labels of both kinds every document counts as good.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("good"))
    sample = save(hash_sample(known, labelled), "sample_labels")
    features = docs.select("doc_id", _features().alias("features"))
    rows = save(features.join(F.broadcast(sample), "doc_id", "left").select("good", "features"), "quality_features")
    taught = rows.where("good is not null").collect()
    good = np.array([float(r["good"]) for r in taught])
    if len(np.unique(good)) < 2:
        return QualityModel(np.zeros(_CONTENT + 1), np.zeros(_METADATA + 1), np.array([0.0, 0.0, 30.0]))
    return co_train(np.array([r["features"] for r in taught]), good, rows.where("good is null"))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Each row's chance to be of good quality; null and empty texts are scored like any other."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about a hundred numbers

    @F.pandas_udf("double")
    def score(text: pd.Series, source: pd.Series, lang: pd.Series, n_chars: pd.Series) -> pd.Series:
        rows = zip(text, source, lang, n_chars, strict=True)
        features = np.array([content_view(t) + metadata_view(*m) for t, *m in rows], dtype=float)
        return pd.Series(shared.value.scores(*_views(features)), dtype="float64")

    return score("text", "source", "lang", F.col("n_chars").cast("double"))


def quality_report(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id, score, keep`` of every row; rows that repeat an id are scored each."""
    scored = docs.select("doc_id", quality_score(docs, model).alias("score"))
    return scored.withColumn("keep", F.col("score") >= keep_from)


def keep_good(docs: DataFrame, model: QualityModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose chance to be good is at least ``keep_from``, with all their columns."""
    score = fresh_name(docs, "score")
    return docs.withColumn(score, quality_score(docs, model)).where(F.col(score) >= keep_from).drop(score)
