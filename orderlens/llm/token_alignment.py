"""How two tokenizers cut the same texts: which tokens overlap, and where both cut at once.

Every token ends at a byte offset of its text. Merging the ends of both
tokenizers in order gives all overlaps, and offsets where both end close a
group of tokens that hold the same bytes. The merge follows a path through the
two lists; a binary search along diagonals finds where the path passes after
every so many steps. The pieces between these points take equal work, need
nothing from each other, and bound the memory that a long text takes. A group
or text that goes on over a border is put together from the pieces' results.

How well a pair of tokens fits depends on all documents that link it. Each
batch of documents keeps a list of its distinct pairs, so that Spark counts
these lists, not single links, and sends every batch the counts of its pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlens.llm.frames import save
from orderlens.llm.sequences import batches_of_words
from orderlens.llm.tokenization import encoder

#: Bytes of text whose pairs share one list, and token ends per piece of the merge.
BATCH_BYTES = 4_000_000
PIECE_ENDS = 1 << 18


def _byte_of_sign() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible sign: itself, or the next free one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Tokens(NamedTuple):
    """Ids of several texts one after the other, and their number per text."""

    ids: np.ndarray
    per_text: np.ndarray

    def of(self, texts: np.ndarray) -> Tokens:
        """Only the tokens of the texts marked true."""
        return Tokens(self.ids[np.repeat(texts, self.per_text)], np.where(texts, self.per_text, 0))


class Tokenizers:
    """The two tokenizers: byte-level BPE (a) and a sentencepiece model (b), which puts a blank before each text."""

    def __init__(self, definition: str, model: bytes) -> None:
        self.encode_a, self.model_b = encoder(definition, plain=True), SentencePieceProcessor(model_proto=model)
        signs, vocabulary = _byte_of_sign(), self.encode_a.tokenizer.get_vocab(with_added_tokens=True)
        own = self.encode_a.tokenizer.get_added_tokens_decoder()
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            table[i] = token.encode() if i in own else bytes(map(signs.__getitem__, token))
        self.bytes_a, self.bytes_b = (pa.array(t, pa.large_binary()) for t in (table, self._pieces()))
        self.size_a, self.size_b = len(self.bytes_a), len(self.bytes_b)
        ends = [(self.size_a, ","), (self.size_a, "|"), (self.size_b, ","), (self.size_b, ";")]
        self.names = pa.array([f"{i}{end}" for size, end in ends for i in range(size)], pa.large_string())

    def _pieces(self) -> list[bytes]:
        pieces = map(self.model_b.id_to_piece, range(self.model_b.get_piece_size()))
        return [bytes([int(p[1:-1], 16)]) if self.model_b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """The tokens of all texts; none for a text that is empty or that the tokens don't give back exactly."""
        spaced = [" " + t for t in texts]
        found = self.model_b.encode(texts, num_threads=1)
        counts = np.fromiter(map(len, found), np.int64, len(found))
        a = Tokens(*self.encode_a(spaced))
        b = Tokens(np.fromiter(chain.from_iterable(found), np.uint32, int(counts.sum())), counts)
        whole = np.array([t != "" for t in texts], dtype=bool)
        for table, tokens in ((self.bytes_a, a), (self.bytes_b, b)):
            whole &= [part == t.encode() for part, t in zip(_joined(table, tokens), spaced, strict=True)]
        return a.of(whole), b.of(whole)


@lru_cache(maxsize=2)
def tokenizers(definition: str, model: bytes) -> Tokenizers:
    """The tokenizers, kept for the next task of a Python worker."""
    return Tokenizers(definition, model)


def _joined(table: pa.Array, tokens: Tokens) -> Iterator[memoryview]:
    """Per text, what its tokens stand for in ``table``, one after the other."""
    parts = table.take(pa.array(tokens.ids))
    offsets = np.frombuffer(parts.buffers()[1], np.int64, len(parts) + 1) if len(parts) else np.zeros(1, np.int64)
    data = memoryview(parts.buffers()[2] or b"").cast("B")
    borders = offsets[np.concatenate([[0], np.cumsum(tokens.per_text)])].tolist()
    return (data[start:end] for start, end in zip(borders[:-1], borders[1:], strict=True))


def merge_path(a: np.ndarray, b: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many numbers of the sorted list ``a`` are among the first ``steps`` of both lists merged; ``a`` goes first on ties."""
    low, high = np.maximum(0, steps - len(b)), np.minimum(steps, len(a))
    while (unsure := np.flatnonzero(low < high)).size:
        middle = (low[unsure] + high[unsure]) // 2
        more = a[middle] <= b[steps[unsure] - 1 - middle]
        low[unsure] = np.where(more, middle + 1, low[unsure])
        high[unsure] = np.where(more, high[unsure], middle)
    return low


class Piece(NamedTuple):
    """Overlaps found in one piece of the merge, as places of tokens, and the last tokens of groups that end in it."""

    link_a: np.ndarray
    link_b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray


def merge_piece(a: np.ndarray, b: np.ndarray, from_a: int, to_a: int, from_b: int, to_b: int) -> Piece:
    """Merge the ends ``a[from_a:to_a]`` and ``b[from_b:to_b]``; of the rest only ``a``'s end before them is read."""
    inside_a, inside_b = a[from_a:to_a], b[from_b:to_b]
    b_before = from_b + np.searchsorted(inside_b, inside_a, "left")
    a_upto = from_a + np.searchsorted(inside_a, inside_b, "right")
    both = (a_upto > 0) & (a[np.maximum(a_upto, 1) - 1] == inside_b) if len(a) else np.zeros(len(inside_b), dtype=bool)
    places_a, places_b = np.arange(from_a, to_a), np.arange(from_b, to_b)
    return Piece(
        np.concatenate([places_a, a_upto[~both]]), np.concatenate([b_before, places_b[~both]]), a_upto[both] - 1, places_b[both]
    )


def merge_pieces(a: np.ndarray, b: np.ndarray, size: int) -> Iterator[Piece]:
    """All overlaps of tokens that end at ``a`` and ``b``, from pieces of ``size`` ends."""
    steps = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    cuts_a = merge_path(a, b, steps)
    cuts_b = steps - cuts_a
    for k in range(len(steps) - 1):
        yield merge_piece(a, b, cuts_a[k], cuts_a[k + 1], cuts_b[k], cuts_b[k + 1])


class Alignment(NamedTuple):
    """Tokens of a batch of texts, its groups, and how often each text links each pair of ids."""

    a: Tokens
    b: Tokens
    last_a: np.ndarray
    last_b: np.ndarray
    text: np.ndarray
    pair: np.ndarray
    times: np.ndarray

    def groups(self, names: Tokenizers) -> Iterator[memoryview]:
        """Per text its groups, such as ``a1,a2|b1;a3|b2,b3;``."""
        end_a, end_b = np.zeros(len(self.a.ids), dtype=np.int64), np.zeros(len(self.b.ids), dtype=np.int64)
        end_a[self.last_a] = end_b[self.last_b] = 1
        group_a, group_b = np.cumsum(end_a) - end_a, np.cumsum(end_b) - end_b
        codes = np.empty(len(end_a) + len(end_b), dtype=np.int64)
        codes[np.arange(len(end_a)) + np.concatenate([[0], self.last_b + 1])[group_a]] = self.a.ids + end_a * names.size_a
        codes[np.arange(len(end_b)) + self.last_a[group_b] + 1] = self.b.ids + 2 * names.size_a + end_b * names.size_b
        return _joined(names.names, Tokens(codes, self.a.per_text + self.b.per_text))


def align(a: Tokens, b: Tokens, names: Tokenizers) -> Alignment:
    """Align the tokens that two tokenizers made of the same texts."""
    ends_a, ends_b = (
        np.cumsum(pc.binary_length(t).to_numpy(zero_copy_only=False)[x.ids]) for t, x in ((names.bytes_a, a), (names.bytes_b, b))
    )
    text_ends, pairs = np.cumsum(a.per_text), names.size_a * names.size_b
    keys, times, last = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty((2, 0), np.int64)]
    for piece in merge_pieces(ends_a, ends_b, PIECE_ENDS):
        text = np.searchsorted(text_ends, piece.link_a, "right")
        pair = a.ids[piece.link_a].astype(np.int64) * names.size_b + b.ids[piece.link_b]
        for found, part in zip(np.unique(text * pairs + pair, return_counts=True), (keys, times), strict=True):
            part.append(found)
        last.append(np.stack([piece.last_a, piece.last_b]))
    # A text on the border of two pieces has its pairs in both.
    key, time, ends = np.concatenate(keys), np.concatenate(times), np.concatenate(last, axis=1)
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    key, time = key[order][starts], np.add.reduceat(time[order], starts) if len(starts) else time
    return Alignment(a, b, *ends, key // pairs, key % pairs, time)


def _small(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)


def _numbers(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, 4 * count, codec="zstd"), np.uint32).astype(np.int64)


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_pairs"]


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Ids and texts in batches of bounded size."""
    for batch in batches:
        doc_ids, texts = batch.columns
        for start, end in batches_of_words(pc.fill_null(pc.binary_length(texts), 0).to_pylist(), BATCH_BYTES):
            yield doc_ids[start:end], [t or "" for t in texts[start:end].to_pylist()]


def _aligned(definition: str, model: bytes) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, task = tokenizers(definition, model), TaskContext.get().partitionId()
        for number, (doc_ids, texts) in enumerate(_texts(batches)):
            found = align(*names.encode(texts), names)
            count = len(texts)
            text_ends = np.cumsum(found.a.per_text)
            groups = np.bincount(np.searchsorted(text_ends, found.last_a, "right"), minlength=count)
            links = np.bincount(found.text, found.times, minlength=count).astype(np.int64)
            n_pairs = np.bincount(found.text, minlength=count)
            digests = [hashlib.sha256(g[:-1]).hexdigest() if len(g) else "" for g in found.groups(names)]
            numbers = [found.a.per_text, found.b.per_text, groups, links, n_pairs]
            documents = pa.StructArray.from_arrays(
                [doc_ids, *[pa.array(n, pa.int64()) for n in numbers], pa.array(digests, pa.string())],
                names=["doc_id", *_COUNTS, "groups_sha256"],
            )
            pairs, place = np.unique(found.pair, return_inverse=True)
            lists = [pa.array([x]) for x in (pairs, np.bincount(place, minlength=len(pairs)))]
            columns = [
                pa.array([(task << 32) + number], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, count], pa.int32()), documents),
                *[x.cast(pa.list_(pa.int64())) for x in lists],
                pa.array([_small(place)], pa.binary()),
                pa.array([_small(found.times)], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["batch", "documents", "pairs", "seen", "places", "times"])

    return run


def _with_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the corpus-wide counts of each document's pairs."""
    for batch in batches:
        for documents, places, times, weights in zip(*batch.columns, strict=True):
            rows = documents.values
            doc_ids, *numbers, digests = rows.flatten()
            ends = np.concatenate([[0], np.cumsum(numbers.pop().to_numpy(zero_copy_only=False))])
            # Weights hold twice the count, plus one for the best pairs of an id of the first tokenizer.
            weight = np.empty(0, np.int64) if weights.values is None else weights.values.field(1).to_numpy(zero_copy_only=False)
            place, time = (_numbers(x.as_py(), int(ends[-1])) for x in (places, times))
            sums = [np.concatenate([[0], np.cumsum(time * w)])[ends] for w in (weight[place] & 1, weight[place] >> 1)]
            columns = [doc_ids, *numbers, *[pa.array(np.diff(s)) for s in sums], digests]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *_COUNTS[:-1], "n_best", "count_sum", "groups_sha256"])


def _listed(aligned: DataFrame) -> DataFrame:
    return aligned.select("batch", F.posexplode(F.arrays_zip("pairs", "seen")).alias("place", "p")).select("batch", "place", "p.*")


def linked_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """``pair, documents, best``: the documents that link each pair, and whether no pair of its first id has more."""
    counted = _listed(aligned).groupBy(F.col("pairs").alias("pair")).agg(F.sum("seen").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    return counted.withColumn("best", F.col("documents") == most)


def alignment_report(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How the tokens of two tokenizers match in every document.

    ``docs`` has ``doc_id`` and ``text``; ``definition`` is a byte-level
    tokenizer (a) in JSON form, ``model`` a sentencepiece model (b). Returns per
    document ``n_a`` and ``n_b`` tokens, ``n_groups`` of tokens between offsets
    where both end, ``n_links`` overlapping pairs of tokens, ``n_best`` links whose
    pair of ids is the most frequent of its first id, ``count_sum`` of the
    documents that link each link's pair, and ``groups_sha256``, a digest of all groups.

    Texts that are null or empty, or that either tokenizer doesn't give back
    exactly, have no tokens: zeros and an empty digest. Repeated rows count as
    separate documents. Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    counts = ",".join(f"{c}:bigint" for c in _COUNTS)
    documents = f"documents array<struct<doc_id:{key},{counts},groups_sha256:string>>"
    schema = f"batch bigint, {documents}, pairs array<bigint>, seen array<bigint>, places binary, times binary"
    aligned = save(docs.select("doc_id", "text").mapInArrow(_aligned(definition, model), schema), "aligned")
    counted = linked_pairs(aligned, SentencePieceProcessor(model_proto=model).get_piece_size())
    weight = (F.col("documents") * 2 + F.col("best").cast("int")).alias("weight")
    own = _listed(aligned).drop("seen").withColumnRenamed("pairs", "pair").join(counted.select("pair", weight), "pair")
    weights = own.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("place", "weight"))).alias("weights"))
    rows = aligned.drop("pairs", "seen").join(weights, "batch", "left").select("documents", "places", "times", "weights")
    numbers = ", ".join(f"{c} bigint" for c in [*_COUNTS[:-1], "n_best", "count_sum"])
    return rows.mapInArrow(_with_counts, f"doc_id {key}, {numbers}, groups_sha256 string")


def aligned_groups(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """``doc_id, groups``: the ids of each group, such as ``a1,a2|b1;a3|b2,b3``; empty for texts without tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = tokenizers(definition, model)
        for doc_ids, texts in _texts(batches):
            groups = [str(g[:-1], "ascii") for g in align(*names.encode(texts), names).groups(names)]
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(groups, pa.string())], names=["doc_id", "groups"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, groups string")
