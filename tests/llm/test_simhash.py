import random

import xxhash
from pyspark.sql import functions as F

from orderlens.llm.components import components
from orderlens.llm.simhash import close_links, drop_near_duplicates, fingerprint, near_duplicate_report


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(fingerprints, max_bits):
    """doc id -> smallest id reachable, by comparing all pairs."""
    root = dict.fromkeys(fingerprints)
    for start in sorted(fingerprints):
        if root[start] is None:
            todo, root[start] = [start], start
            while todo:
                x = todo.pop()
                for y, v in root.items():
                    if v is None and (fingerprints[x] ^ fingerprints[y]).bit_count() <= max_bits:
                        root[y] = start
                        todo.append(y)
    return root


def make_texts():
    """Made-up texts with families of edited copies."""
    rng = random.Random(11)
    word = lambda: rng.choice(["Alpha", "beta", "GAMMA", "delta", "öL", "x", "éÉ", "dog", "Cat"]) + str(rng.randrange(60))
    texts = [None, "", " \n ", "one two", "ONE two", "one two three four"]
    for _ in range(25):
        words = [word() for _ in range(rng.choice([4, 40, 400]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return texts


def test_report_matches_all_pairs(spark, docs_of):
    texts = make_texts()
    expected = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    roots = groups_of(expected, 4)
    rows = near_duplicate_report(docs_of(list(enumerate(texts)))).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{expected[i]:016x}", roots[i]) for i in expected
    }
    assert len(set(roots.values())) < len(roots)
    kept = {r["doc_id"] for r in drop_near_duplicates(docs_of(list(enumerate(texts)))).collect()}
    assert kept == set(roots.values())


def test_large_buckets_are_cut_again(spark):
    rng = random.Random(7)
    center = rng.getrandbits(63)
    values = {center ^ sum(1 << b for b in rng.sample(range(63), 3)) for _ in range(60)}
    values |= {rng.getrandbits(63) for _ in range(200)}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    expected = groups_of({v: v for v in values}, 4)
    for size in (40, 10_000):
        roots = {r["node"]: r["root"] for r in components(close_links(table, 4, bucket_size=size)).collect()}
        assert {v: roots.get(v, v) for v in values} == expected


def test_components_of_chains_stars_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 40)] + [(7, 7), (None, 3), (200, 5), (200, 5)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert roots == dict.fromkeys(range(100, 161), 100) | dict.fromkeys([*range(5, 40), 200], 5)
    assert components(spark.createDataFrame([], "node long, other long")).collect() == []


def test_repeated_rows_missing_ids_and_clashing_names(spark, docs_of):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (2, "quite another text here"), (None, "lone")]
    docs = docs_of(rows).withColumn("fingerprint", F.lit("x")).withColumn("component_id", F.lit(None))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted(
        [(1, "a b c d"), (1, "a b c d"), (0, "a b c d"), (2, "quite another text here"), (0, "lone")]
    )
    assert near_duplicate_report(docs.limit(0)).collect() == []


def test_very_long_text():
    assert fingerprint("a b c d " * 50_000) == fingerprint("a b c d " * 50_000 + " ")
