"""Personal data search against a plain search with Python's patterns."""

import hashlib
import random
import re

from orderlens.llm.personal_data import find_personal_data, personal_data_report


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (2 if i % 2 else 1)
        total += v - 9 if v > 9 else v
    return total % 10 == 0


def plain_spans(text):
    text = text or ""
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return out


# Made-up personal data; 4111... is the usual test number of card networks.
TEXTS = [
    None,
    "",
    "no data here",
    "mail a.b+c@x.example.com or a@b.c_d@e.f, x@y, @z.com, é𝄞 q@w.e",
    "a@b.c@d.e.f a@b.com_c@d.org",
    "hosts 1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 001.002.003.004 1.2.3",
    "card 4111 1111 1111 1111, 4111-1111-1111-1112 4111111111111111 0000000000000000000 5",
    "call +1 (988) 555-2485 or +49.30.123456-- or +1 2 or +123456789012345678",
    "iban DE89 3704 0044 0532 0130 00 and DE88 3704 0044 0532 0130 00",
    "𝄞𝄞 1.1.1.1 𝄞 2.2.2.2",
    "9 " * 30000,
    "a." * 30000,
    "1.1.1.1 " * 3000,
]


def test_matches_plain_search(spark, docs_of):
    rng = random.Random(5)
    alphabet = ["@", ".", "+", "-", "_", " ", "1", "22", "333", "a", "b.c", "é", "(", ")", "4111111111111111", "\n"]
    texts = TEXTS + ["".join(rng.choice(alphabet) for _ in range(60)) for _ in range(300)]
    rows = personal_data_report(docs_of(list(enumerate(texts)))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert r["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[r["doc_id"]][:200]
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("iban")) == listed
        for kind in ("email", "ip", "card", "phone"):
            assert r[f"n_{kind}"] == sum(s[0] == kind for s in spans)


def test_checksums_and_context(spark, docs_of):
    texts = ["IBAN DE89 3704 0044 0532 0130 00.", "x DE88 3704 0044 0532 0130 00.", "server 10.0.0.1", "then 10.0.0.1"]
    found = {r["doc_id"]: r["findings"] for r in find_personal_data(docs_of(list(enumerate(texts)))).collect()}
    assert [(f["kind"], f["start"], f["end"]) for f in found[0]] == [("iban", 5, 32)]
    assert found[1] == []
    assert found[2][0]["score"] > found[3][0]["score"]


def test_account_numbers_end_where_their_country_says(spark, docs_of):
    """Example numbers of no real account, each followed by upper-case words, digits or another number."""
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT611904300234573201", "BE68 5390 0754 7034", "NO93 8601 1117 947"]
    texts = [f"{n} {after}" for n in numbers for after in ("BIC CAIXESBB", "12", "EUR", "ABCD 1234", numbers[0])]
    found = {r["doc_id"]: r["findings"] for r in find_personal_data(docs_of(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        number = numbers[i // 5]
        expected = [(0, len(number))] + ([(len(number) + 1, len(text))] if i % 5 == 4 else [])
        assert [(f["start"], f["end"]) for f in found[i] if f["kind"] == "iban"] == expected, text


def test_empty_table_and_extra_columns(spark, docs_of):
    assert personal_data_report(docs_of([]).limit(0)).collect() == []
    from pyspark.sql import functions as F

    clashing = docs_of([(1, "a@b.cc"), (1, "a@b.cc")]).withColumn("spans", F.lit(3)).withColumn("digits", F.lit(1))
    assert [r["n_email"] for r in personal_data_report(clashing).collect()] == [1, 1]
