import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import token_files, tokenization
from orderlens.llm.tokenization import Encoder, read_file, tokenizer_path


@pytest.fixture(scope="module")
def definition():
    return read_file(tokenizer_path("byte_bpe_50k.json")).decode()


@pytest.mark.parametrize("bits", range(1, 33))
def test_packing_is_exact_and_small(bits):
    rng = np.random.default_rng(bits)
    for count in (0, 1, 7, 1000):
        ids = rng.integers(0, 2**bits, count, dtype=np.uint64).astype(np.uint32)
        data = token_files.pack(ids, bits)
        assert len(data) == -(-count * bits // 8)
        assert token_files.unpack(data, count, bits).tolist() == ids.tolist()


def test_words_encode_like_whole_texts(definition, monkeypatch):
    monkeypatch.setattr(tokenization, "_CUT_LENGTH", 30)
    rng = random.Random(1)
    parts = list(" \n\t\r\x1c\x1f\x85\xa0 　​᠎") + ["a", "It's", "12", "!!", "é", "日本", "<|endoftext|>", "'ll", "  ", " x", "½", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(4000)] + ["", "long " * 50]
    for plain in (False, True):
        whole = Tokenizer.from_str(definition)
        whole.encode_special_tokens = plain
        encode = Encoder(definition, plain)
        assert encode.by_word
        for some in (texts[:1500], texts[1500:]):
            ids, lengths = encode(some)
            expected = [whole.encode(t, add_special_tokens=False).ids for t in some]
            assert np.split(ids, np.cumsum(lengths)[:-1])[0].tolist() == expected[0]
            assert lengths.tolist() == list(map(len, expected))
            assert ids.tolist() == [i for e in expected for i in e]


def test_other_tokenizers_take_whole_texts():
    definition = read_file(tokenizer_path("word_bpe_49k.json")).decode()
    encode, texts = Encoder(definition), ["Some  words\nhere", "", "more"]
    expected = [Tokenizer.from_str(definition).encode(t, add_special_tokens=False).ids for t in texts]
    assert not encode.by_word and encode(texts)[0].tolist() == [i for e in expected for i in e]


def test_files_give_all_ids_back(spark, docs_of, definition, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 50)
    long_text = "one very long text " * 20_000
    rows = [(i * 7 % 101 - 5, f"text {i}\nof <|endoftext|> words " * (i % 4)) for i in range(101)]
    rows += [(2**53 + 1, long_text), (500, None), (501, ""), (7, "again"), (7, "again"), (None, "no id")]
    docs = docs_of([(*r, "en", "s", 1) for r in rows]).withColumnRenamed("n_chars", "place").repartition(5)
    token_files.write_token_files(docs, scratch, definition, 2)
    whole = Tokenizer.from_str(definition)
    ids_of = {t: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for _, t in rows}
    got = sorted(token_files.token_report(spark, scratch).collect(), key=lambda r: r["start"])
    ids = [r["doc_id"] for r in got]
    assert ids == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    checksum = lambda found: zlib.crc32(np.array(found, dtype="<u4").tobytes())
    assert sorted((r["doc_id"] or 0, r["n_tokens"], r["ids_crc32"]) for r in got) == sorted(
        (i or 0, len(ids_of[t]), checksum(ids_of[t])) for i, t in rows
    )
    assert [r["start"] for r in got] == np.cumsum([0, *[r["n_tokens"] for r in got]])[:-1].tolist()
    total = sum(map(len, map(ids_of.get, (t for _, t in rows))))
    everything = token_files.read_ids(spark, scratch, 0, total + 5)
    assert len(everything) == total and checksum(everything[-len(ids_of[long_text]) :]) == checksum(ids_of[long_text])
    middle = got[40]
    assert token_files.read_ids(spark, scratch, middle["start"] + 1, 60).tolist() == everything[middle["start"] + 1 :][:60].tolist()


def test_no_documents(spark, docs_of, definition, scratch):
    token_files.write_token_files(docs_of([]), scratch, definition, 2)
    assert token_files.token_report(spark, scratch).collect() == []
    assert token_files.read_ids(spark, scratch, 0, 5).tolist() == []
