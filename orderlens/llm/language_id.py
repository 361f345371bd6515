"""Language of texts and of the spans of mixed-language texts.

The scripts of a word's letters narrow its candidate languages. Among these,
character trigrams score the word, and the best path through the scores
(Viterbi, with a penalty for switching) labels every word.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.frames import save
from orderlens.llm.sequences import Steps, WordTable, batches_of_words

#: Code point ranges (first, last) of scripts; letters elsewhere count as "other".
SCRIPTS = {
    "latin": ((0x41, 0x5A), (0x61, 0x7A), (0xAA, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "devanagari": ((0x900, 0x97F),),
    "thai": ((0xE00, 0xE7F),),
    "hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
}
#: The most trigrams that the model keeps of each language, most frequent first.
MAX_TRIGRAMS = 20_000
#: Distinct words that a training task counts before it passes their trigrams on.
HELD_WORDS = 500_000
#: A script belongs to a language if at least this share of the language's words are written in it.
SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 8.0
UNDETERMINED = "und"


def _characters(wanted: Callable[[str], bool]) -> str:
    """All characters that are ``wanted``, as ranges of a regular expression."""
    points = np.array([p for p in range(sys.maxunicode + 1) if wanted(chr(p))])
    starts = np.flatnonzero(np.diff(points, prepend=-2) > 1)
    ends = np.append(starts[1:], len(points)) - 1
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(points[starts].tolist(), points[ends].tolist(), strict=True))


_LETTERS = _characters(str.isalpha)
_MARKS = _characters(lambda c: unicodedata.category(c).startswith("M"))
#: Letters with their vowel signs and accents; number signs such as a half are none.
_WORD = re.compile(f"[{_LETTERS}][{_LETTERS}{_MARKS}]*")
# Much faster, and the same where a text has no marks or number signs; these are a few signs and some above U+0300.
_PLAIN_WORD = re.compile(r"[^\W\d_]+")
_MAY_DIFFER = re.compile("[²³¹¼-¾\u0300-\u200f\u2060-\U0010ffff]")


def word_pattern(text: str) -> re.Pattern[str]:
    """The pattern that finds the words of a text."""
    return _WORD if _MAY_DIFFER.search(text) else _PLAIN_WORD


def script_of(word: str) -> str:
    """Script of a word's first letter."""
    point = ord(word[0])
    for name, ranges in SCRIPTS.items():
        if any(first <= point <= last for first, last in ranges):
            return name
    return "other"


def trigrams(word: str) -> list[str]:
    padded = f"^{word.lower()}$"
    return [padded[i : i + 3] for i in range(max(1, len(padded) - 2))]


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: dict[str, int]  # row of each in weights
    weights: np.ndarray  # log chance by trigram and language; the last row is for unknown ones
    scripts: dict[str, np.ndarray]  # 0 for the script's languages, a large penalty for others

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log chance of each word in each language, relative to the best one."""
        rows = np.empty((len(words), len(self.languages)))
        get, unknown = self.trigrams.get, len(self.trigrams)
        everywhere = np.zeros(len(self.languages))
        for i, word in enumerate(words):
            scores = self.weights[[get(g, unknown) for g in trigrams(word)]].sum(axis=0)
            scores += self.scripts.get(script_of(word), everywhere)
            rows[i] = scores - scores.max()
        return np.maximum(rows, -1e3)


def _gram_counts(words: dict[str, Counter[str]]) -> pd.DataFrame:
    """Trigrams and scripts of counted words, by language."""
    out = []
    for lang, counted in words.items():
        counts: dict[str, int] = {}
        for word, n in counted.items():
            for gram in (*trigrams(word), f"script:{script_of(word)}"):
                counts[gram] = counts.get(gram, 0) + n
        out += [(lang, gram, n) for gram, n in counts.items()]
    return pd.DataFrame(out, columns=["lang", "gram", "n"])


def fit_languages(labelled: DataFrame, max_trigrams: int = MAX_TRIGRAMS) -> LanguageModel:
    """Learn from the texts and non-null ``lang`` of all rows."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: dict[str, Counter[str]] = {}
        for frame in frames:
            for lang, text in zip(frame["lang"], frame["text"], strict=True):
                words.setdefault(lang, Counter()).update(word_pattern(text or "").findall(text or ""))
            if sum(map(len, words.values())) > HELD_WORDS:
                yield _gram_counts(words)
                words = {}
        yield _gram_counts(words)

    counted = labelled.where("lang is not null").select("lang", "text").mapInPandas(read, "lang string, gram string, n long")
    languages = sorted(r["lang"] for r in labelled.where("lang is not null").select("lang").distinct().collect())
    summed = counted.groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    by_lang = F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by")
    by_gram = save(summed.groupBy("gram").agg(F.sum("n").alias("total"), by_lang), "trigram_counts")  # read twice below
    is_script = F.col("gram").startswith("script:")
    scripts = by_gram.where(is_script).collect()
    grams = by_gram.where(~is_script)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    ranked = grams.select("gram", F.explode("by").alias("lang", "n")).withColumn("place", place)
    frequent = ranked.where(F.col("place") <= max_trigrams).select("gram").distinct()
    best = grams.join(frequent, "gram", "left_semi").collect()
    counts = np.array([[r["by"].get(x, 0) for x in languages] for r in best] or np.zeros((0, len(languages))), dtype=float)
    counts = np.concatenate([counts, np.zeros((1, len(languages)))]) + 0.5
    words = {x: sum(r["by"].get(x, 0) for r in scripts) or 1 for x in languages}
    penalties = {
        r["gram"].removeprefix("script:"): np.array(
            [0.0 if r["by"].get(x, 0) >= SCRIPT_SHARE * words[x] else -50.0 for x in languages]
        )
        for r in scripts
    }
    return LanguageModel(languages, {r["gram"]: i for i, r in enumerate(best)}, np.log(counts / counts.sum(axis=0)), penalties)


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text."""
    steps = Steps(lengths)
    local = scores[steps.words]
    choice = np.empty(len(local), dtype=np.int32)
    stays = np.empty(local.shape, dtype=bool)
    leaders = np.empty(len(local), dtype=np.int32)
    total = np.zeros((0, scores.shape[1]))
    for t in range(len(steps)):
        now, n = steps.rows(t), steps.active[t]
        if t:
            total = total[:n]
            switched = total.max(axis=1, keepdims=True) - penalty
            stays[now], leaders[now] = total >= switched, total.argmax(axis=1)
            total = np.maximum(total, switched) + local[now]
        else:
            total = local[now].copy()
        total -= total.max(axis=1, keepdims=True)
        choice[now] = total.argmax(axis=1)  # holds for texts that end here
    for t in range(len(steps) - 1, 0, -1):
        later, n = steps.rows(t), steps.active[t]
        current = choice[later]
        kept = stays[later][np.arange(n), current]
        choice[steps.rows(t - 1)][:n] = np.where(kept, current, leaders[later])
    path = np.empty(len(local), dtype=np.int32)
    path[steps.words] = choice
    return path


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every row.

    ``lang_pred`` is the language of most letters, ``score`` its share of them.
    ``spans`` lists runs of words of one language: language, start and end in
    code points, ends exclusive. Texts without letters (null, empty) are
    ``und`` with score 0 and no spans. Ties go to the language first in the
    alphabet. Rows are judged each, whatever their id; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most MAX_TRIGRAMS rows per language

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = WordTable(model.word_scores)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            for start, end in batches_of_words([len(t) // 5 + 1 for t in texts]):
                part = texts[start:end]
                words = [word_pattern(t).findall(t) for t in part]
                lengths = np.array([len(w) for w in words])
                flat = [w for text in words for w in text]
                path = np.zeros(0, dtype=int)
                if flat and model.languages:
                    path = best_path(table(flat), lengths[lengths > 0], penalty)
                letters = np.fromiter(map(len, flat), np.int64, len(flat))
                out, first = [], 0
                for text, n in zip(part, lengths.tolist(), strict=True):
                    out.append(_summary(text, path[first : first + n], letters[first : first + n], model.languages))
                    first += n
                result = pd.DataFrame(out, columns=["lang_pred", "score", "spans"])
                result.insert(0, "doc_id", frame["doc_id"].iloc[start:end].to_numpy())
                yield result

    schema = "doc_id string, lang_pred string, score double, spans array<struct<lang:string,start:int,end:int>>"
    # Ids travel as text, as pandas would round large numbers beside a null.
    judged = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(judge, schema)
    return judged.withColumn("doc_id", F.col("doc_id").cast("long"))


def _summary(text: str, path: np.ndarray, letters: np.ndarray, languages: list[str]) -> tuple[str, float, list]:
    if not len(path):
        return UNDETERMINED, 0.0, []
    shares = np.bincount(path, weights=letters, minlength=len(languages)) / letters.sum()
    best = int(shares.argmax())
    edges = np.flatnonzero(path[1:] != path[:-1]) + 1
    pattern = word_pattern(text)
    if not len(edges):  # most texts: one language from the first letter to the last
        places = [(pattern.search(text).start(), len(text) - _trailing(text, pattern))]
        return languages[best], float(shares[best]), [{"lang": languages[best], "start": places[0][0], "end": places[0][1]}]
    places = [m.span() for m in pattern.finditer(text)]
    firsts, lasts = [0, *edges.tolist()], [*(edges - 1).tolist(), len(path) - 1]
    spans = [
        {"lang": languages[path[a]], "start": places[a][0], "end": places[b][1]} for a, b in zip(firsts, lasts, strict=True)
    ]
    return languages[best], float(shares[best]), spans


def _trailing(text: str, pattern: re.Pattern[str]) -> int:
    """Characters after the last word."""
    end, start = len(text), len(text) - 1
    while not (found := pattern.match(text, start)):
        start -= 1
    return end - found.end()
