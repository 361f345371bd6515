"""Remove word passages that an earlier document holds too.

Level by level: windows of half the passage length are compared first, and only
those that repeat in another document are extended to the whole length.

Comparing every window would cost a row for each word. Instead each long window
is represented by the half window in it with the smallest hash. Equal long
windows choose equal halves, and neighbouring long windows mostly share theirs,
so a document sends one row for each *run* of long windows with the same half.
Inside a copied passage whole runs are equal and are settled by one comparison.
Only runs that differ although their half repeats, at the ends of passages and
around edits, are extended window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import row_key, save

WINDOW_WORDS = 50
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_NO_ID = -(2**63)


class WordHashes(dict):
    """64-bit hashes of words; starts anew after a million words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Windows:
    """Hashes of any windows of a text."""

    def __init__(self, words: list[bytes], hashes: WordHashes) -> None:
        n = len(words)
        values = np.fromiter(map(hashes.__getitem__, words), np.uint64, n)
        powers = np.full(n + 1, _BASE)
        powers[0] = 1
        self.inverse = np.full(n + 1, _INVERSE)
        self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:n], dtype=np.uint64)])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def of(self, length: int) -> np.ndarray:
        starts = np.arange(len(self.sums) - length)
        return self.between(starts, starts + length)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of each ``span`` neighbours."""
    width = 1
    while width * 2 <= span:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (span - width)], values[span - width :])


def _runs(windows: Windows, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Half window hash, first and last window start of each run of windows."""
    halves = _smallest(windows.of(length // 2), length - length // 2 + 1)
    edges = np.flatnonzero(halves[1:] != halves[:-1]) + 1
    first = np.concatenate([[0], edges])
    return halves[first], first, np.concatenate([edges - 1, [len(halves) - 1]])


def _find_runs(length: int):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows, columns = [], []
            for row, text in enumerate(batch["text"]):
                words = (text.as_py() or "").encode().split()
                if len(words) >= length:
                    windows = Windows(words, hashes)
                    half, first, last = _runs(windows, length)
                    run = windows.between(first, last + length)
                    rows.append(np.full(len(first), row))
                    columns.append((half.view(np.int64), run.view(np.int64), first, last))
            if rows:
                keys = batch.select(["row_key", "doc_id"]).take(pa.array(np.concatenate(rows)))
                merged = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)]
                names = ["row_key", "doc_id", "half", "run", "first", "last"]
                yield pa.RecordBatch.from_arrays([*keys.columns, *merged], names)

    return read


def _extend(length: int):
    """The distinct whole windows of the given runs."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for i, (text, firsts, lasts) in enumerate(zip(batch["text"], batch["firsts"], batch["lasts"], strict=True)):
                windows = Windows(text.as_py().encode().split(), hashes)
                pairs = zip(firsts.as_py(), lasts.as_py(), strict=True)
                starts = np.concatenate([np.arange(a, b + 1) for a, b in pairs])
                found = np.unique(windows.between(starts, starts + length).view(np.int64))
                keys = batch.select(["row_key", "doc_id"]).take(pa.array(np.full(len(found), i)))
                yield pa.RecordBatch.from_arrays([*keys.columns, pa.array(found)], ["row_key", "doc_id", "window"])

    return read


def _cut(length: int):
    """Texts without the words of the given runs and windows."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            columns = [batch[c] for c in ("text", "firsts", "lasts", "windows")]
            for text, firsts, lasts, found in zip(*columns, strict=True):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, dtype=np.int64)
                if firsts.is_valid:
                    np.add.at(change, firsts.as_py(), 1)
                    np.add.at(change, np.array(lasts.as_py()) + length, -1)
                if found.is_valid:
                    own = Windows(words, hashes).of(length).view(np.int64)
                    starts = np.flatnonzero(np.isin(own, found.values.to_numpy()))
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                keep = np.cumsum(change[:-1]) == 0
                if not keep.all():
                    kept = [words[i] for i in np.flatnonzero(keep).tolist()]
                else:
                    kept = words
                texts.append(b" ".join(kept).decode())
                n_words.append(len(words))
                n_removed.append(len(words) - len(kept))
            arrays = [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_words), pa.array(n_removed)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "text", "n_words", "n_removed"])

    return read


_KEYS = "row_key long, doc_id long"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, text, n_words, n_removed``: texts without the passages that an earlier document holds.

    A word goes if it lies in ``window`` (at least 2) consecutive words that also follow each
    other in a document with a smaller ``doc_id``. Passages are compared as
    they stand in ``docs``, whatever is removed elsewhere. Words are separated
    by ASCII blanks; the kept ones are joined by one space. Null texts become
    empty. Rows that share an id do not remove each other's words; rows without
    id come before all others and keep their null id. Other columns are ignored.
    """
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    texts = docs.select(row_key().alias("row_key"), ids, "text")
    found = texts.mapInArrow(_find_runs(window), f"{_KEYS}, half long, run long, first long, last long")
    runs = save(found, "window_runs")

    # First level: half windows that occur in more than one document.
    earliest = runs.groupBy("half", "run").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"))
    earliest = save(earliest, "distinct_runs")
    by_half = earliest.groupBy("half").agg(
        F.min("origin").alias("low"), F.max("latest").alias("high"), (F.count(F.lit(1)) > 1).alias("differ")
    )
    repeated = by_half.where("low < high").select("half", "differ")
    origins = save(earliest.join(repeated, "half"), "repeated_runs")
    known = save(runs.join(origins, ["half", "run"]), "repeated_run_places")

    # Second level: runs that an earlier document has as a whole are settled; the first of each
    # kind is extended to whole windows if its half window occurs in other runs as well.
    settled = known.where("origin < doc_id").groupBy("row_key").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
    )
    open_runs = known.where("origin = doc_id and differ").groupBy("row_key").agg(
        F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")
    )
    extended = texts.join(save(open_runs, "open_runs"), "row_key").mapInArrow(_extend(window), f"{_KEYS}, window long")
    extended = save(extended.distinct(), "extended_windows")
    first_seen = extended.groupBy("window").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("latest"))
    later = extended.join(first_seen.where("origin < latest"), "window").where("origin < doc_id")
    windows = later.groupBy("row_key").agg(F.collect_list("window").alias("windows"))

    marks = save(settled.join(windows, "row_key", "full"), "passages")
    marked = docs.select(row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        marks, "row_key", "left"
    )
    return marked.mapInArrow(_cut(window), "doc_id long, text string, n_words long, n_removed long")


def passage_report(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word counts of every document and a digest of the text that is left."""
    kept = F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    return remove_repeated_passages(docs, window).select("doc_id", "n_words", "n_removed", kept)
