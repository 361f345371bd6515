"""Training input as token ids, packed into the fewest bits that the vocabulary needs.

Documents are encoded in the order of their ids and written in blocks of whole
documents. All ids take the same number of bits, so numpy unpacks a block in
one step. Two Parquet tables make up the format:

* ``blocks``: ``shard``, ``first`` (ids of the shard before the block), ``n_ids``,
  ``bits``, ``ids`` (the packed ids, lowest bit first) and ``documents``, with
  the id, the first position in the block and the number of ids of each document;
* ``shards``: how many ids lie before each shard.

A position of the whole corpus thus leads to its block, which Parquet finds
without reading the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.sequences import batches_of_words
from orderlens.llm.tokenization import encoder
from orderlens.sources.sinks import write_table

#: Bytes of text per block; a longer document has a block of its own.
BLOCK_BYTES = 1_000_000


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bit first, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(spread[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that ``pack`` packed, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype(np.uint32)
    spread = np.zeros((count, 32), dtype=np.uint8)
    spread[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return np.packbits(spread, axis=1, bitorder="little").view("<u4").ravel().astype(np.uint32)


def _documents(doc_ids: pa.Array, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    rows = pa.StructArray.from_arrays([doc_ids, pa.array(starts), pa.array(lengths)], names=["doc_id", "start", "n_tokens"])
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


def _blocks(definition: str, end_id: int, bits: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, first = encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids, texts = batch.column("doc_id"), batch.column("text")
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
            for start, end in batches_of_words(sizes, BLOCK_BYTES):
                found, lengths = encode([t or "" for t in texts[start:end].to_pylist()])
                ids = np.insert(found, np.cumsum(lengths), end_id)
                ends = np.cumsum(lengths + 1)
                documents = _documents(doc_ids[start:end], ends - lengths - 1, lengths + 1)
                columns = [[shard], [first], [len(ids)], [bits], [pack(ids, bits)]]
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
                parts = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*parts, documents], names=["shard", "first", "n_ids", "bits", "ids", "documents"])
                first += len(ids)

    return write


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int) -> None:
    """Encode all documents and write their ids to ``folder``, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; ``definition`` is a tokenizer in the
    JSON form of the ``tokenizers`` library. No special tokens are added but
    ``end_id`` after each document; one without text is that id alone.
    Documents without an id come first, those that repeat an id are ordered by
    a hash of their text. Other columns are ignored.
    """
    size = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    bits = max(size - 1, end_id, 1).bit_length()
    key = docs.schema["doc_id"].dataType.simpleString()
    documents = f"array<struct<doc_id:{key},start:bigint,n_tokens:bigint>>"
    schema = f"shard int, first bigint, n_ids bigint, bits int, ids binary, documents {documents}"
    order = ["doc_id", "tie", "place"]
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"), F.monotonically_increasing_id().alias("place"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    blocks = write_table(ordered.mapInArrow(_blocks(definition, end_id, bits), schema), f"{folder}/blocks")
    before = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    write_table(shards.select("shard", "n_ids", before.alias("before")).coalesce(1), f"{folder}/shards")


def _read(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks with ``start``, the number of ids of the corpus before each."""
    blocks, shards = spark.read.parquet(f"{folder}/blocks"), spark.read.parquet(f"{folder}/shards").drop("n_ids")
    return blocks.join(shards, "shard").withColumn("start", F.col("before") + F.col("first"))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, count, bits, data, documents in zip(*batch.columns, strict=True):
            ids = unpack(data.as_buffer(), count.as_py(), bits.as_py()).astype("<u4", copy=False)
            rows = documents.values
            starts, lengths = (rows.field(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)]
            columns = [rows.field(0), pa.array(starts + start.as_py()), pa.array(lengths), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_report(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; the checksum covers its
    ids as little-endian unsigned 32-bit integers.
    """
    blocks = _read(spark, folder)
    key = blocks.schema["documents"].dataType.elementType["doc_id"].dataType.simpleString()
    columns = blocks.select("start", "n_ids", "bits", "ids", "documents")
    return columns.mapInArrow(_digests, f"doc_id {key}, start long, n_tokens long, ids_crc32 long")


def read_ids(spark: SparkSession, folder: str, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` of the corpus on (fewer at its end), reading only their blocks."""
    end = start + count
    shards = spark.read.parquet(f"{folder}/shards").where((F.col("before") < end) & (F.col("before") + F.col("n_ids") > start))
    parts = []
    for shard in shards.orderBy("shard").collect():
        a, b = start - shard["before"], end - shard["before"]
        inside = (F.col("shard") == shard["shard"]) & (F.col("first") < b) & (F.col("first") + F.col("n_ids") > a)
        blocks = spark.read.parquet(f"{folder}/blocks").where(inside).select("first", "n_ids", "bits", "ids").orderBy("first")
        for row in blocks.toLocalIterator():
            ids = unpack(row["ids"], row["n_ids"], row["bits"])
            parts.append(ids[max(0, a - row["first"]) : max(0, b - row["first"])])
    return np.concatenate([np.empty(0, dtype=np.uint32), *parts])
