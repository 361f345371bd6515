"""Remove lines that many documents repeat.

Lines are known by a 128-bit hash. The hashes of repeated lines are dealt over
shards; each shard has a minimal perfect hash that numbers its lines without
gaps, and arrays that hold under that number a fingerprint, the number of
documents and the last document of the line. The documents' lines visit the
shard arrays instead of being joined with a table of lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import fresh_name, row_key, save, sorted_groups

MIN_CHARS = 40
MIN_DOCUMENTS = 5
#: Lines that one shard's arrays hold on average, at most.
SHARD_LINES = 1 << 16
_BLANKS = b" \t\n\r\x0b\x0c"
_NO_ID = -(2**63)


class LineIndex:
    """A minimal perfect hash over 64-bit keys with arrays for their values.

    Keys that are alone in their slot of the first bit array are placed; the
    others move on to the next, smaller array. A key's number is the count of
    set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray, values: list[np.ndarray]) -> None:
        self.sizes, self.bits, self.values = sizes, bits, values
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, values: list[np.ndarray]) -> LineIndex:
        """``keys`` must be distinct."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            slots = cls._slots(left, len(sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[slots]]
        index = cls(sizes, np.concatenate([*levels, np.zeros(0, np.uint64)]), [])
        numbers = index.number(keys)
        for v in values:
            placed = np.empty_like(v)
            placed[numbers] = v
            index.values.append(placed)
        return index

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. Unknown keys get -1 or the number of a known one."""
        numbers, left, offset = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = self._slots(keys[left], level, size) + offset
            words, place = self.bits[slots >> 6], (slots & 63).astype(np.uint64)
            found = (words >> place & np.uint64(1)).astype(bool)
            below = np.bitwise_count(words & ((np.uint64(1) << place) - np.uint64(1)))
            numbers[left[found]] = (self.before[slots >> 6] + below)[found]
            left, offset = left[~found], offset + size
        return numbers


def _long_lines(min_chars: int):
    """Rows of long lines: position, 128-bit hash, and 1 for the first such line of its document."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, positions, first, digests = [], [], [], []
            for row, text in enumerate(batch.column(2)):
                seen = set()
                for i, line in enumerate((text.as_py() or "").encode().lower().split(b"\n")):
                    line = line.strip(_BLANKS)
                    if len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars):
                        digest = xxhash.xxh3_128_digest(line)
                        rows.append(row)
                        positions.append(i)
                        first.append(digest not in seen)
                        digests.append(digest)
                        seen.add(digest)
            hashes = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            taken = batch.select([0, 1]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [
                    *taken.columns,
                    pa.array(positions, pa.int32()),
                    pa.array(np.array(first, dtype=np.int64)),
                    pa.array(np.ascontiguousarray(hashes[:, 0])),
                    pa.array(np.ascontiguousarray(hashes[:, 1])),
                ],
                ["row_key", "doc_id", "position", "first", "slot_hash", "line_check"],
            )

    return read


_LINE_ROWS = "row_key long, doc_id long, position int, first long, slot_hash long, line_check long"
_INDEX_ROWS = "shard long, sizes array<long>, bits binary, checks binary, documents binary, last_doc binary"


def _build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, hashes, checks, documents, last_doc in sorted_groups(batches, keys=1):
        index = LineIndex.build(hashes.view(np.uint64), [checks, documents, last_doc])
        arrays = [index.bits, *index.values]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(shard[:1]),
                pa.array([index.sizes], pa.list_(pa.int64())),
                *[pa.array([a.tobytes()], pa.binary()) for a in arrays],
            ],
            ["shard", "sizes", "bits", "checks", "documents", "last_doc"],
        )


def _probe_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines that are known to their shard and have a later document. Every shard's arrays come before its lines."""
    index, shard = None, None
    for batch in batches:
        stored = np.flatnonzero(batch["bits"].is_valid().to_numpy(zero_copy_only=False)).tolist()
        shards = batch["shard"].to_numpy()
        # A batch can hold lines of several shards, each behind its own arrays.
        edges = sorted({0, *stored, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), batch.num_rows})
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start in stored:
                row = {n: batch[n][start].as_py() for n in ("sizes", "bits", "checks", "last_doc")}
                values = [np.frombuffer(row[n], np.int64) for n in ("checks", "last_doc")]
                index, shard = LineIndex(row["sizes"], np.frombuffer(row["bits"], np.uint64), values), shards[start]
                start += 1
            if start == end or shard != shards[start]:
                continue
            lines = batch.slice(start, end - start)
            numbers = index.number(lines["slot_hash"].to_numpy().view(np.uint64))
            checks, last_doc = index.values
            known = (numbers >= 0) & (checks[numbers] == lines["line_check"].to_numpy())
            known &= lines["doc_id"].to_numpy() < last_doc[numbers]
            yield lines.select(["row_key", "position"]).filter(pa.array(known))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``row_key, position``: the lines to remove. See ``drop_repeated_lines``."""
    spark = docs.sparkSession
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    texts = docs.select(row_key().alias("row_key"), ids.alias("doc_id"), F.col("text").alias("text"))
    lines = save(texts.mapInArrow(_long_lines(min_chars), _LINE_ROWS), "long_lines")
    counted = lines.groupBy("slot_hash", "line_check").agg(
        F.sum("first").alias("documents"), F.max("doc_id").alias("last_doc")
    )
    known = save(counted.where(F.col("documents") >= min_documents), "repeated_lines")
    shards = max(known.count() // SHARD_LINES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    shard = F.pmod("slot_hash", F.lit(shards))
    index = save(
        known.dropDuplicates(["slot_hash"])
        .select(shard.alias("shard"), "slot_hash", "line_check", "documents", "last_doc")
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(_build_shards, _INDEX_ROWS),
        "line_index",
    )
    visits = lines.withColumn("shard", shard)
    # A shard with a very common line gets copies, so that its visitors spread over as many tasks.
    loads = save(visits.groupBy("shard").agg(F.count(F.lit(1)).alias("visits")), "shard_loads")
    mean = loads.agg(F.avg("visits")).collect()[0][0] or 1.0
    crowded = save(
        loads.where(F.col("visits") > 2 * mean).select("shard", F.ceil(F.col("visits") / mean).alias("copies")), "crowded_shards"
    )
    copies = F.coalesce("copies", F.lit(1))
    arrays = index.join(crowded, "shard", "left").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), copies - 1)))
    visits = visits.join(crowded, "shard", "left").withColumn("copy", F.pmod("row_key", copies))
    both = arrays.drop("copies", "documents").unionByName(visits.drop("copies", "first"), allowMissingColumns=True)
    return (
        both.repartition("shard", "copy")
        .sortWithinPartitions("shard", "copy", F.col("bits").isNull())
        .mapInArrow(_probe_shards, "row_key long, position int")
    )


def _without(text: Column, positions: Column) -> Column:
    lines = F.split(text, "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")


def _with_positions(docs: DataFrame, min_chars: int, min_documents: int) -> tuple[DataFrame, str, str]:
    """``docs`` with the lines to drop (null for none), and the names of the two columns that it adds: row and lines."""
    row, positions = fresh_name(docs, "dropped_row"), fresh_name(docs, "dropped_positions")
    lines = repeated_lines(docs, min_chars, min_documents)
    lists = lines.groupBy(F.col("row_key").alias(row)).agg(F.collect_set("position").alias(positions))
    return docs.join(lists, row_key() == F.col(row), "left"), row, positions


def _cleaned(positions: Column) -> Column:
    text = F.col("text")
    return F.when(positions.isNull(), text).otherwise(_without(text, positions))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that at least ``min_documents`` documents hold, except in the last of them.

    Lines are compared without outer blanks and ASCII case, and only if they
    then have at least ``min_chars`` characters. The last document is the one
    with the largest ``doc_id``; it keeps all its copies. Rows that repeat an
    id count as documents of their own. Rows without id come before all
    others. Null texts stay null, and a text can become empty. Adds
    ``n_lines`` (before) and ``n_dropped``, in place of columns of these names.
    """
    joined, *added = _with_positions(docs, min_chars, min_documents)
    text, positions = F.col("text"), F.col(added[1])
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    new = {
        "n_lines": F.coalesce(n_lines, F.lit(1)).cast("long"),
        "n_dropped": F.when(positions.isNull(), 0).otherwise(F.size(positions)).cast("long"),
        "text": _cleaned(positions),
    }
    return joined.withColumns(new).drop(*added)


def clean_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Like ``drop_repeated_lines``, but with the columns of ``docs`` only; ``n_chars`` follows the text."""
    joined, *added = _with_positions(docs, min_chars, min_documents)
    positions = F.col(added[1])
    n_chars = F.when(positions.isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    return joined.withColumn("text", _cleaned(positions)).withColumn("n_chars", n_chars).drop(*added)


def line_report(docs: DataFrame) -> DataFrame:
    """Line counts of every document and a digest of the text that is left."""
    kept = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return drop_repeated_lines(docs.select("doc_id", "text")).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))
