"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are cut into one block more than the bits that may differ, so
close fingerprints agree in at least one block. Fingerprints that share a block
meet in a bucket, where their distances are counted. A bucket that is too large
for one task is cut again along its remaining bits by the same rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.frames import fresh_name, row_key, save, sorted_groups

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints that one bucket may hold before it is cut again.
BUCKET_SIZE = 100_000
_CHUNK = 1 << 15  # shingles whose bits are counted at a time


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer; 0 without words.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = (ends - [len(w) for w in words]).tolist()
    ends = ends.tolist()[min(width, len(words)) - 1 :]
    counts, digest = np.zeros(64, dtype=np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(ends), _CHUNK):
        part = zip(starts[i : i + _CHUNK], ends[i : i + _CHUNK], strict=False)
        hashes = np.array([digest(joined[s:e], 42) for s, e in part], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(ends)).tobytes(), "big", signed=True)


def _fingerprint_column(text: str, width: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(F.col(text))


def _finer(mask: int, max_bits: int) -> list[int]:
    """``mask`` joined with each block of the bits that it leaves out; signed, as Spark's long."""
    free = [b for b in range(64) if not mask >> b & 1]
    blocks = [part for part in np.array_split(free, max_bits + 1) if len(part)]
    return [int(np.uint64(mask % 2**64 | sum(1 << int(b) for b in part)).astype(np.int64)) for part in blocks]


def _linked(fingerprints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect all fingerprints connected within a bucket: each one to a first one."""
    nodes, others = [], []
    fingerprints = fingerprints.view(np.uint64)
    if len(fingerprints) <= 256:  # most small buckets hold no close pair: find out at once
        close = np.bitwise_count(fingerprints[:, None] ^ fingerprints[None, :]) <= max_bits
        fingerprints = fingerprints[close.sum(axis=1) > 1]
    while len(fingerprints) > 1:
        first, fingerprints = fingerprints[0], fingerprints[1:]
        reached = [first]
        while reached and len(fingerprints):
            close = np.bitwise_count(fingerprints ^ reached.pop()) <= max_bits
            if close.any():
                found = fingerprints[close]
                nodes.append(found.view(np.int64))
                others.append(np.full(len(found), first).view(np.int64))
                reached.extend(found)
                fingerprints = fingerprints[~close]
    return nodes, others


def _link_buckets(max_bits: int):
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, others, size = [], [], 0
        for _, _, fingerprints in sorted_groups(batches, keys=2):
            if len(fingerprints) < 2:
                continue
            a, b = _linked(fingerprints, max_bits)
            nodes += a
            others += b
            size += sum(map(len, a))
            if size > 100_000:
                yield pa.RecordBatch.from_arrays([np.concatenate(nodes), np.concatenate(others)], ["node", "other"])
                nodes, others, size = [], [], 0
        if nodes:
            yield pa.RecordBatch.from_arrays([np.concatenate(nodes), np.concatenate(others)], ["node", "other"])

    return link


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Links ``node, other`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every close pair is listed, but every close pair is connected.
    """
    def in_buckets(rows: DataFrame, masks: Column) -> DataFrame:
        return rows.select("fingerprint", F.explode(masks).alias("mask")).select(
            "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("block"), "fingerprint"
        )

    rows = in_buckets(distinct, F.array(*[F.lit(m) for m in _finer(0, max_bits)]))
    ready = None
    while True:
        counts = rows.groupBy("mask", "block").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > bucket_size)
        large = save(counts.select("mask", "block"), "large_buckets")
        masks = [r["mask"] for r in large.select("mask").distinct().collect()]
        small = rows.join(large, ["mask", "block"], "left_anti") if masks else rows
        ready = small if ready is None else ready.unionByName(small)
        if not masks:
            break
        finer = F.create_map(*[x for m in masks for x in (F.lit(m), F.array(*[F.lit(f) for f in _finer(m, max_bits)]))])
        rows = in_buckets(rows.join(large, ["mask", "block"], "left_semi"), finer[F.col("mask")])
    dealt = ready.repartition("mask", "block").sortWithinPartitions("mask", "block")
    return dealt.mapInArrow(_link_buckets(max_bits), "node long, other long")


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, row_key, fingerprint, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints of at most ``max_bits`` differing bits. Texts without words
    (null, empty, blank) have fingerprint 0. Rows that repeat an id are
    fingerprinted each. A row without id belongs to its group, but gives no
    name to it; a group without any id has a null one. Other columns are ignored.
    """
    rows = docs.select("doc_id", row_key().alias("row_key"), _fingerprint_column("text", width).alias("fingerprint"))
    rows = save(rows, "fingerprints")
    distinct = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    roots = components(close_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = save(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint_groups")
    return rows.join(groups, "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id")


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group."""
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_duplicate_groups(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the first document (smallest ``doc_id``) of each near-duplicate group.

    Rows without id stay, as do equal rows that repeat the first document.
    """
    groups = near_duplicate_groups(docs, width, max_bits)
    name = fresh_name(docs, "dropped")
    dropped = groups.where("doc_id <> component_id").select(F.col("row_key").alias(name)).distinct()
    return docs.join(save(dropped, "near_duplicates"), row_key() == F.col(name), "left_anti")
