"""Find test items inside documents: MinHash sketches by item size, then exact containment.

A document holds an item if it has at least ``threshold`` of the item's word
shingles. Then at most ``(1 - threshold) * n`` of the item's ``n`` shingles are
missing, so one of its ``(1 - threshold) * n + 1`` smallest shingle hashes must
occur in the document, however long that is. These minima are the item's
sketch. Items are partitioned by size, and each partition takes the sketch
length that its largest items need.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import fresh_name, row_key, save

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: Thai, Lao, Myanmar, Khmer, kana, Bopomofo and Han: written without spaces between words.
_UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u312F\u31A0-\u31BF\u31F0-\u31FF"
    r"\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}]"
)
_log = logging.getLogger(__name__)


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits; in scripts without spaces, each letter."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $0 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: Column, width: int, make) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.when(F.size(words) >= width, F.transform(starts, lambda i: make(*[F.get(words, i + k) for k in range(width)])))


def _texts(words: Column, width: int) -> Column:
    return F.array_distinct(_shingles(words, width, lambda *w: F.concat_ws(" ", *w)))


def item_sketches(items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """``item_key, item_id, shingles, size_class, sketch`` of every item with at least ``width`` words."""
    words = items.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") >= width)
    hashed = words.select(
        "item_id",
        _texts(F.col("words"), width).alias("shingles"),
        F.array_sort(F.array_distinct(_shingles(F.col("words"), width, F.xxhash64))).alias("hashes"),
    ).withColumn("size_class", F.floor(F.log2(F.size("hashes"))).cast("int"))
    missing = F.floor(F.lit(round(1 - threshold, 9)) * (F.pow(F.lit(2), F.col("size_class") + 1) - 1))
    return hashed.select(
        F.xxhash64("item_id", "shingles").alias("item_key"),
        "item_id",
        "shingles",
        "size_class",
        F.slice("hashes", F.lit(1), missing.cast("int") + 1).alias("sketch"),
    ).dropDuplicates(["item_key"])


def count_short_items(items: DataFrame, width: int = SHINGLE_WORDS) -> int:
    """How many items have fewer than ``width`` words, so that no search finds them."""
    return items.where(F.coalesce(F.size(_words(F.col("text"))), F.lit(0)) < width).count()


def find_leaks(
    docs: DataFrame, items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Pairs ``doc_id, item_id, containment`` where a document holds at least ``threshold`` of an item's shingles.

    Words are compared without case and punctuation. Items of fewer than
    ``width`` words (null and empty ones too) match nothing, as such short
    phrases occur by chance; a warning in the log tells their number. Rows that share a ``doc_id`` or ``item_id`` are
    searched each and reported once with their best containment. Other
    columns are ignored.
    """
    return _leaks(docs, items, width, threshold).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def _leaks(docs: DataFrame, items: DataFrame, width: int, threshold: float) -> DataFrame:
    short = count_short_items(items, width)
    if short:
        _log.warning("%d items have fewer than %d words and are not searched", short, width)
    sketches = save(item_sketches(items, width, threshold), "item_sketches")
    # Hashes above every sketch can't match, so documents don't send them on.
    ceiling = sketches.agg(F.max(F.array_max("sketch")).alias("top")).collect()[0]["top"]
    probes = save(sketches.select("item_key", "size_class", F.explode("sketch").alias("hash")), "item_probes")
    texts = docs.select("doc_id", "text", row_key().alias("row_key"))
    hashed = texts.select("row_key", _words(F.col("text")).alias("words")).select(
        "row_key", F.size("words").alias("n_words"), _shingles(F.col("words"), width, F.xxhash64).alias("hashes")
    )
    top = F.lit(ceiling if ceiling is not None else -(2**63))
    sent = hashed.select("row_key", "n_words", F.explode(F.filter("hashes", lambda h: h <= top)).alias("hash"))
    enough = F.col("n_words") >= F.floor(F.pow(F.lit(2), F.col("size_class")) * threshold)
    candidates = save(
        sent.join(probes, "hash").where(enough).select("row_key", "item_key").distinct(), "leak_candidates"
    )
    pairs = texts.join(candidates, "row_key").select("doc_id", "row_key", "item_key", _words(F.col("text")).alias("words"))
    checked = pairs.join(sketches.select("item_key", "item_id", "shingles"), "item_key").select(
        "doc_id",
        "row_key",
        "item_id",
        (F.size(F.array_intersect("shingles", _texts(F.col("words"), width))) / F.size("shingles")).alias("containment"),
    )
    return checked.where(F.col("containment") >= threshold)


def drop_leaks(docs: DataFrame, items: DataFrame, width: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that hold no test item, with all their columns. See ``find_leaks``."""
    name = fresh_name(docs, "leak")
    leaks = save(_leaks(docs, items, width, threshold).select(F.col("row_key").alias(name)).distinct(), "leaks")
    return docs.join(leaks, row_key() == F.col(name), "left_anti")
