import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlens.llm import token_alignment
from orderlens.llm.tokenization import read_file, tokenizer_path


@pytest.fixture(scope="module")
def files():
    return read_file(tokenizer_path("byte_bpe_50k.json")).decode(), read_file(tokenizer_path("piece_bpe_32k.model"))


def plain_spans(text, definition, model):
    """Tokens of both tokenizers as (id, start, end) in bytes, or nothing."""
    if not text:
        return [], []
    a, b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    signs = token_alignment._byte_of_sign()
    part_a = lambda i: bytes(signs[c] for c in a.id_to_token(i))
    part_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    out = []
    for ids, part in ((a.encode(" " + text, add_special_tokens=False).ids, part_a), (b.encode(text), part_b)):
        parts = list(map(part, ids))
        if b"".join(parts) != (" " + text).encode():
            return [], []
        ends = np.cumsum(list(map(len, parts))).tolist()
        out.append(list(zip(ids, [0, *ends], ends)))
    return tuple(out)


def plain_result(texts, definition, model):
    rows, held = [], Counter()
    for text in texts:
        a, b = plain_spans(text, definition, model)
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        held.update(set(links))
        shared = sorted({x[2] for x in a} & {y[2] for y in b})
        names = lambda spans, low, high: ",".join(str(s[0]) for s in spans if low < s[2] <= high)
        groups = ";".join(f"{names(a, low, high)}|{names(b, low, high)}" for low, high in zip([0, *shared], shared))
        rows.append((a, b, shared, links, groups))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    for a, b, shared, links, groups in rows:
        best = sum(held[p] == most[p[0]] for p in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield groups, (len(a), len(b), len(shared), len(links), best, sum(held[p] for p in links), digest)


def test_equals_comparing_all_spans(spark, docs_of, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "BATCH_BYTES", 300)
    monkeypatch.setattr(token_alignment, "PIECE_ENDS", 7)
    rng = random.Random(2)
    parts = ["word", "Überraschung", " ", "  ", "\n", "naïve", "日本語", "12,5", "<|endoftext|>", "</s>", "<0x41>", "🙂", "internationalisation", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(80)]
    texts += [None, "", " ", "▁ is a sign of its own", "same text", "same text", "x", "\x00"]
    docs = docs_of([(None if i == 3 else i % 70, t) for i, t in enumerate(texts)]).withColumn("batch", F.lit(1)).repartition(3)
    expected = list(plain_result(texts, *files))
    got = [tuple(r)[1:] for r in token_alignment.alignment_report(docs, *files).collect()]
    assert sorted(got) == sorted(row for _, row in expected)
    groups = [r["groups"] for r in token_alignment.aligned_groups(docs, *files).collect()]
    assert sorted(groups) == sorted(g for g, _ in expected)


def test_pieces_give_the_same_overlaps_whatever_their_size():
    rng = np.random.default_rng(4)
    for _ in range(50):
        end = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(end - 1) < 0.5) + 1, end) for _ in range(2))
        whole = [set(zip(*map(np.ndarray.tolist, p[:2]))) for p in token_alignment.merge_pieces(a, b, 1000)][0]
        for size in (1, 2, 5):
            pieces = list(token_alignment.merge_pieces(a, b, size))
            links = [link for p in pieces for link in zip(p.link_a.tolist(), p.link_b.tolist())]
            assert len(links) == len(set(links)) and set(links) == whole
            assert sum((p.last_a.tolist() for p in pieces), []) == np.flatnonzero(np.isin(a, b)).tolist()


def test_long_text_and_no_documents(spark, docs_of, files):
    text = "A very long text with Überraschungen. " * 20_000
    row = token_alignment.alignment_report(docs_of([(1, text)]), *files).collect()[0]
    assert row["n_links"] == row["n_a"] + row["n_b"] - row["n_groups"] == row["count_sum"]
    assert token_alignment.alignment_report(docs_of([]), *files).collect() == []
