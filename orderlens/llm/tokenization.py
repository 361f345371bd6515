"""Encoding of many texts with public tokenizers, each distinct word once."""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np

# One tokenizer per task is enough; threads of its own would compete with other tasks.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer

_SPACE = "\t-\r \x85\xa0  -     　"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Parts of a text that byte-level BPE encodes independently: letters up to a sign that is none, what
#: else stands between white space (both with the blank before them), a line break between words, or a
#: longer run of white space with the word after it.
_WORD = re.compile(f" ?[{_LETTER}]+(?![^\\x00-@\\[-`{{-\\x7f])| ?[^{_SPACE}]+|\n(?=[^{_SPACE}])|[{_SPACE}]+[^{_SPACE}]*")
_CUT = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")
_CUT_LENGTH = 4_000_000
_KNOWN_WORDS = 1_000_000


def _word_by_word(definition: dict) -> bool:
    """Whether no token of this tokenizer crosses the borders of ``_WORD``."""
    split = definition.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space", True)
    own = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in definition["added_tokens"])
    bare = not any(definition.get(part) for part in ("normalizer", "truncation", "padding"))
    return plain and own and bare


def _pieces(text: str) -> list[str]:
    """A very long text in parts that end between two words."""
    parts, start = [], 0
    while len(text) - start > _CUT_LENGTH and (cut := _CUT.search(text, start + _CUT_LENGTH)):
        parts.append(text[start : cut.start()])
        start = cut.start()
    return [*parts, text[start:]]


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library, without special tokens around them.

    With ``plain`` the names of special tokens within a text are ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.by_word = _word_by_word(json.loads(definition))
        self._forget()

    def _forget(self) -> None:
        self.places: defaultdict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.lengths = (np.empty(0, dtype=t) for t in (np.uint32, np.int64, np.int64))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, text: str) -> np.ndarray:
        words = _WORD.findall(text)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and their number per text."""
        if not self.by_word:
            return self._encode(texts)
        if len(self.places) > _KNOWN_WORDS:
            self._forget()
        words = [[self._encode_words(part) for part in _pieces(text)] for text in texts]
        if new := len(self.places) - len(self.lengths):
            ids, lengths = self._encode([*islice(reversed(self.places), new)][::-1])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])
        places = np.concatenate([np.empty(0, dtype=np.int64), *chain.from_iterable(words)])
        per_text = np.fromiter((sum(map(len, parts)) for parts in words), np.int64, len(words))
        lengths = self.lengths[places]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[places] - ends[:-1], lengths)
        return self.ids[at], np.diff(ends[np.concatenate([[0], np.cumsum(per_text)])])


@lru_cache(maxsize=4)
def encoder(definition: str, plain: bool = False) -> Encoder:
    """The encoder of a tokenizer's JSON definition, kept with its words for the next task of a Python worker."""
    return Encoder(definition, plain)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
