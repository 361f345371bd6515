"""Toxic spans and document scores from a linear-chain conditional random field.

Documents are labelled as a whole, so the words of the training documents are
labelled first: a word is toxic if it, or a beginning of it, occurs in toxic
documents and practically never in clean ones. A two-state conditional random
field learns from these labelled words which words, and which neighbours, make
a word toxic; its own marginals then label the words anew, and it learns again.
Its forward-backward marginals give every word's chance to be toxic. A logistic
model turns their strongest value, their sum and the length of the text into a
document score, as long texts hold some such words by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import hash_sample, save
from orderlens.llm.sequences import Steps, WordTable, batches_of_words

#: Word beginnings of these lengths are features next to the whole word.
BEGINNINGS = (3, 4, 5, 6, 7)
#: A feature counts as a mark of toxic documents if its odds would come about by chance once in exp(9) features.
MIN_SURPRISE = 9.0
#: Least log odds of a feature; the field decides how much weak ones count.
MIN_ODDS = 1.5
#: Words after which a training document is cut, so that many short pieces are learned from at once.
PIECE_WORDS = 64
#: Toxic and clean documents, each, in which words are counted, at most.
TRAINING = 7_500
#: Steps of learning before the field labels the training words anew, and after it.
LEARNING_STEPS = (80, 25)
#: Toxic and clean documents, each, that the field and the document score are fitted on.
SAMPLE = 1_500
TOXIC_FROM = 0.7
_WORD = re.compile(r"\w+")


def features_of(word: str) -> list[str]:
    """The lower-case word itself (marked by a final ``$``) and its beginnings (marked by ``*``)."""
    word = word.lower()
    return [word + "$", *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Learned weights. ``evidence`` is the log odds of each feature."""

    evidence: dict[str, float]
    emission: np.ndarray  # weights of a word's evidence, of its neighbours' and of having any, and a constant
    transition: np.ndarray  # score of (from state, to state)
    document: np.ndarray  # weights of a document's strongest and summed marginals, its length, and a constant

    def word_evidence(self, words: list[str]) -> np.ndarray:
        get = self.evidence.get
        return np.array([max(get(f, 0.0) for f in features_of(w)) for w in words], dtype=np.float64).reshape(-1)

    def marginals(self, evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's chance to be toxic, for concatenated texts of the given word counts."""
        return _forward_backward(_factors(_inputs(evidence, lengths), self.emission), np.exp(self.transition), Steps(lengths))[0]

    def scores(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return _sigmoid(_summaries(marginals, lengths) @ self.document)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _inputs(evidence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per word: its evidence, the larger one of the words next to it in the same text, whether it has any, and 1."""
    texts = np.repeat(np.arange(len(lengths)), lengths)
    same = texts[1:] == texts[:-1]
    beside = np.zeros(len(evidence))
    beside[1:] = evidence[:-1] * same
    beside[:-1] = np.maximum(beside[:-1], evidence[1:] * same)
    return np.column_stack([evidence, beside, evidence > 0, np.ones(len(evidence))])


def _factors(inputs: np.ndarray, emission: np.ndarray) -> np.ndarray:
    """How much each word favours the toxic state over the clean one."""
    return np.exp(np.clip(inputs @ emission, -30, 30))


def _forward_backward(
    factors: np.ndarray, moves: np.ndarray, steps: Steps, with_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the toxic state at each word and, if asked for, of each pair of states summed over all neighbours."""
    local = np.ones((len(factors), 2))
    local[:, 1] = factors[steps.words]
    ahead, behind = np.empty_like(local), np.ones_like(local)
    pairs = np.zeros((2, 2))
    for t in range(len(steps)):
        now = steps.rows(t)
        state = local[now] if t == 0 else (ahead[steps.rows(t - 1)][: steps.active[t]] @ moves) * local[now]
        ahead[now] = state / state.sum(axis=1, keepdims=True)
    for t in range(len(steps) - 2, -1, -1):
        n = steps.active[t + 1]
        later = local[steps.rows(t + 1)] * behind[steps.rows(t + 1)]
        state = later @ moves.T
        total = state.sum(axis=1, keepdims=True)
        behind[steps.rows(t)][:n] = state / total
        if with_pairs:
            joint = ahead[steps.rows(t)][:n, :, None] * moves * later[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    both = ahead * behind
    chance = np.empty(len(factors))
    chance[steps.words] = both[:, 1] / both.sum(axis=1)
    return chance, pairs


def _summaries(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: its largest marginal, the logarithms of their sum and of the number of words, and 1."""
    out = np.ones((len(lengths), 4))
    out[:, :2] = 0
    out[:, 2] = np.log1p(lengths)
    full = np.flatnonzero(lengths)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(lengths[full])[:-1]])
        out[full, 0] = np.maximum.reduceat(marginals, starts)
        out[full, 1] = np.log1p(np.add.reduceat(marginals, starts))
    return out


def feature_evidence(labelled: DataFrame) -> dict[str, float]:
    """Log odds of words and beginnings that mark toxic documents, counted over all labelled documents."""

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            features = [
                sorted({f for w in set(_WORD.findall(t or "")) for f in features_of(w)}) for t in frame["text"]
            ]
            yield pd.DataFrame({"feature": features, "toxic": frame["toxic"]}).explode("feature").dropna()

    totals = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = labelled.select("text", "toxic").mapInPandas(read, "feature string, toxic int").groupBy("feature").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")
    )
    odds = F.log(F.col("in_toxic") / (toxic + 1) / ((F.col("in_clean") + 0.5) / (clean + 1)))
    # How unlikely it is that so many of the feature's documents are toxic by chance.
    both, share = F.col("in_toxic") + F.col("in_clean"), (toxic + 1) / (toxic + clean + 2)
    surprise = F.col("in_toxic") * F.log(F.col("in_toxic") / both / share) + F.when(F.col("in_clean") == 0, 0.0).otherwise(
        F.col("in_clean") * F.log(F.col("in_clean") / both / (1 - share))
    )
    strong = (
        counts.where("in_toxic > 0")
        .select("feature", odds.alias("odds"), surprise.alias("surprise"))
        .where((F.col("odds") > MIN_ODDS) & (F.col("surprise") > MIN_SURPRISE))
    )
    # Each of these is in several of the labelled documents, whose number is bounded.
    return {r["feature"]: float(r["odds"]) for r in strong.select("feature", "odds").collect()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: int = TRAINING, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` (0 or 1) that ``labels`` gives to some of them.

    Word evidence is counted over up to ``training`` toxic and ``training``
    clean documents, so that rare toxic ones take part; the field and the
    document score are fitted on up to ``sample`` of each. All are chosen by a
    hash of their id.
    """
    known = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    per_class = [hash_sample(known.where(F.col("toxic") == t), training) for t in (0, 1)]
    chosen_labels = F.broadcast(save(per_class[0].unionByName(per_class[1]), "training_labels"))  # at most ``training`` rows each
    labelled = save(docs.select("doc_id", "text").join(chosen_labels, "doc_id"), "training_texts")
    evidence = feature_evidence(labelled)
    chosen = [hash_sample(labelled.where(F.col("toxic") == t), sample) for t in (0, 1)]
    rows = chosen[0].unionByName(chosen[1]).select("text", "toxic").collect()
    model = ToxicityModel(evidence, np.array([1.0, 0.0, 0.0, -4.0]), np.zeros((2, 2)), np.array([6.0, 2.0, 0.0, -4.0]))
    texts = [_WORD.findall(r["text"] or "") for r in rows]
    labels = np.array([r["toxic"] for r in rows if _WORD.search(r["text"] or "")])
    texts = [t for t in texts if t]
    if not texts or len(set(labels.tolist())) < 2:
        return model
    lengths = np.array([len(t) for t in texts])
    words = model.word_evidence([w for t in texts for w in t])
    pieces = np.concatenate([np.diff([*range(0, n, PIECE_WORDS), n]) for n in lengths.tolist()])
    in_toxic = np.repeat(labels == 1, lengths)
    toxic = (words > 0) & in_toxic
    for steps in LEARNING_STEPS:
        _fit_field(model, _inputs(words, lengths), toxic, Steps(pieces), steps)
        found = (model.marginals(words, lengths) >= 0.5) & in_toxic
        if not found.any():
            break
        toxic = found
    _fit_document(model, _summaries(model.marginals(words, lengths), lengths), labels)
    return model


def _fit_field(model: ToxicityModel, inputs: np.ndarray, toxic: np.ndarray, steps: Steps, rounds: int) -> None:
    """Gradient ascent on the likelihood of the labelled words."""
    states = toxic[steps.words].astype(int)
    seen = np.zeros((2, 2))
    for t in range(1, len(steps)):
        np.add.at(seen, (states[steps.rows(t - 1)][: steps.active[t]], states[steps.rows(t)]), 1)
    scale = 1 / max(1, toxic.sum())
    weights = np.concatenate([model.emission, model.transition.ravel()])
    own = len(model.emission)
    first, second = np.zeros(len(weights)), np.zeros(len(weights))
    for i in range(1, rounds + 1):
        chance, pairs = _forward_backward(_factors(inputs, weights[:own]), np.exp(weights[own:].reshape(2, 2)), steps, True)
        missing = toxic - chance
        slope = np.concatenate([missing @ inputs, (seen - pairs).ravel()]) * scale - 0.01 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += 0.2 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    model.emission, model.transition = weights[:own], weights[own:].reshape(2, 2)


def _fit_document(model: ToxicityModel, summaries: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression by Newton steps. Both classes weigh the same, however rare toxic documents are."""
    weights = np.zeros(summaries.shape[1])
    counts = np.where(labels == 1, 2 * labels.sum(), 2 * (1 - labels).sum()) / len(labels)
    for _ in range(25):
        chance = _sigmoid(summaries @ weights)
        slope = summaries.T @ ((labels - chance) / counts) - 0.1 * weights
        curve = (summaries * (chance * (1 - chance) / counts)[:, None]).T @ summaries + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    model.document = weights


def toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``doc_id, score, predicted, toxic_starts, toxic_ends`` of every row.

    ``score`` (0 to 1) is higher the likelier the text is toxic, ``predicted``
    is 1 from ``toxic_from`` on. The offsets are those of words whose marginal
    is at least one half, in code points from 0, ends exclusive; neighbouring
    words make one span. Texts without words (null, empty) score like texts
    without any toxic word. Rows are scored each, whatever their id; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # words of a bounded number of documents

    def score(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        table = WordTable(model.word_evidence)
        for frame in frames:
            texts = [t or "" for t in frame["text"]]
            for start, end in batches_of_words([len(t) // 5 + 1 for t in texts]):
                part = texts[start:end]
                words = [_WORD.findall(t) for t in part]
                lengths = np.array([len(w) for w in words])
                marginals = np.zeros(0)
                if lengths.sum():
                    evidence = table([w for text in words for w in text])
                    marginals = model.marginals(evidence, lengths[lengths > 0])
                scores = model.scores(marginals, lengths)
                spans = _spans(part, marginals, lengths)
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[start:end].to_numpy(),
                        "score": scores,
                        "predicted": (scores >= toxic_from).astype("int32"),
                        "toxic_starts": [[a for a, _ in s] for s in spans],
                        "toxic_ends": [[b for _, b in s] for s in spans],
                    }
                )

    schema = "doc_id string, score double, predicted int, toxic_starts array<int>, toxic_ends array<int>"
    # Ids travel as text, as pandas would round large numbers beside a null.
    scored = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(score, schema)
    return scored.withColumn("doc_id", F.col("doc_id").cast("long"))


def _spans(texts: list[str], marginals: np.ndarray, lengths: np.ndarray) -> list[list[tuple[int, int]]]:
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    ends = np.cumsum(lengths)
    toxic = np.flatnonzero(marginals >= 0.5)
    owners = np.searchsorted(ends, toxic, side="right")
    for text in np.unique(owners).tolist():
        places = [m.span() for m in _WORD.finditer(texts[text])]
        last = -2
        for word in (toxic[owners == text] - (ends[text] - lengths[text])).tolist():
            begin = spans[text].pop()[0] if word == last + 1 else places[word][0]
            spans[text].append((begin, places[word][1]))
            last = word
    return spans
