"""Clashing column names, large ids beside a null, and letters of other scripts."""

import pytest
from pyspark.sql import functions as F

from orderlens.llm import decontamination, language_id, line_dedup, personal_data, simhash, toxicity

LINE = "a line of more than forty characters that comes again and again"


@pytest.mark.parametrize("name", ["dropped", "_dropped", "leak", "_leak", "_row", "_positions", "dropped_row", "dropped_positions"])
def test_extra_columns_may_have_any_name(docs_of, name):
    docs = docs_of([(i, f"{LINE}\nown words of text number {i}") for i in range(6)]).withColumn(name, F.lit("kept"))
    items = docs.select(F.col("doc_id").alias("item_id"), F.lit("nothing like any of these documents here").alias("text"))
    for cleaned in (
        simhash.drop_near_duplicates(docs),
        decontamination.drop_leaks(docs, items),
        line_dedup.clean_lines(docs),
    ):
        assert cleaned.columns == docs.columns and {r[name] for r in cleaned.select(name).collect()} == {"kept"}


def test_large_ids_beside_a_null(spark, docs_of):
    docs = docs_of([(2**53 + 1, "some text"), (None, "some text"), (2**53 + 3, "bad text")]).coalesce(1)
    labels = spark.createDataFrame([(2**53 + 1, 0, 0), (2**53 + 3, 0, 1)], "doc_id long, quality int, toxic int")
    found = [
        language_id.identify_languages(docs, language_id.fit_languages(docs)),
        toxicity.toxicity(docs, toxicity.fit_toxicity(docs, labels)),
    ]
    for rows in found:
        assert {r["doc_id"] for r in rows.collect()} == {2**53 + 1, 2**53 + 3, None}


def test_letters_and_number_signs(docs_of):
    texts = ["plain words here", "½ ² Ⅷ 12", "हिन्दी की किताब", None]
    docs = docs_of([(i, t, "hi" if i == 2 else "en", "s", 1) for i, t in enumerate(texts)])
    rows = {r["doc_id"]: r for r in language_id.identify_languages(docs, language_id.fit_languages(docs)).collect()}
    assert [rows[i]["lang_pred"] for i in range(4)] == ["en", "und", "hi", "und"]
    assert [tuple(s) for s in rows[2]["spans"]] == [("hi", 0, len(texts[2]))]
    assert language_id._WORD.findall(texts[2]) == texts[2].split()


def test_rare_languages_keep_their_trigrams(docs_of):
    docs = docs_of([(i, "abcdefghijklmnop " * 50, "xx", "s", 1) for i in range(5)] + [(9, "qrstuv", "yy", "s", 1)])
    model = language_id.fit_languages(docs, max_trigrams=3)
    assert len(model.trigrams) == 6 and any("q" in gram for gram in model.trigrams)


def test_context_counts_whole_words(docs_of):
    docs = docs_of([(1, "shipping 10.20.30.40"), (2, "the ip 10.20.30.40")])
    scores = {r["doc_id"]: r["findings"][0]["score"] for r in personal_data.find_personal_data(docs).collect()}
    assert scores[1] < scores[2]


def test_fast_and_exact_word_patterns_agree():
    signs = "".join(map(chr, range(0x3100)))
    for text in (signs[:0x300], signs, "Straße ª º ʰ", "x² y", "“quoted” – text…"):
        assert language_id.word_pattern(text).findall(text) == language_id._WORD.findall(text)
    every = [chr(p) for p in (*range(0x300), *range(0x2010, 0x2060))]
    assert all(language_id.word_pattern(c).findall(c) == language_id._WORD.findall(c) for c in every)
