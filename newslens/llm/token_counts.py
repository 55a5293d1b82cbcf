"""Exact token counts of texts and of their prefixes.

The tokenizers handled here never join characters across white space, and split
words into pieces that are encoded alone. Within a piece, the count of each prefix
is filled from shorter prefixes (``prefix_tokens``); pieces and words add up. This
table answers how long a text is, how much of it fits a budget and what any leading
part costs, without encoding anything again. Words repeat, so each different word is
counted once per worker.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newslens.llm import scan
from newslens.llm.prefix_tokens import PrefixTokens

TOKENIZER = "word_bpe_49k.json"
#: Words a worker remembers before it starts anew; this bounds memory only.
REMEMBERED = 500_000
_COUNTERS: dict[int, WordCounter] = {}


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 up."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {b: chr(b) for b in printing} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordCounter(dict):
    """Token count by word, equal to that of the ``tokenizers`` library.

    Most new words are letters, perhaps with a comma or full stop behind. Where the
    tokenizer lower-cases texts and takes a run of letters as one piece, such words
    are split here. All others are split by the tokenizer's own rules.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.counts = PrefixTokens(definition)
        steps = json.loads(definition)
        normal, split = ([x["type"] for x in (steps[k] or {}).get(v, [])] for k, v in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers")))
        self.letters_alone = (
            normal == ["NFC", "Replace", "Lowercase"] and split == ["Split", "ByteLevel"]
            and r"|[\p{L}]+|" in steps["pre_tokenizer"]["pretokenizers"][0]["pattern"].get("Regex", "")
        )
        self.byte_letters = _byte_letters()
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in steps["added_tokens"]) + ")") if steps["added_tokens"] else None

    def learn(self, words: list[bytes]) -> None:
        if len(self) > REMEMBERED:
            self.clear()
        pieces: dict[bytes, list[str]] = {}
        special: dict[bytes, int] = {}
        for word in {w for w in words if w not in self}:
            stem = word.rstrip(b".,")
            letters = self._letters(stem.decode()) if self.letters_alone and stem else None
            if letters is not None:
                pieces[word] = [letters] if stem == word else [letters, word[len(stem) :].decode()]
            else:
                parts = self._parts(word.decode())
                special[word] = len(parts) // 2
                pieces[word] = [p for part in parts[::2] for p, _ in self._split(part)[1]]
        totals = dict(self.counts.totals(p for found in pieces.values() for p in found))
        self.update((word, special.get(word, 0) + sum(map(totals.__getitem__, found))) for word, found in pieces.items())

    def _letters(self, word: str) -> str | None:
        """The one piece of a word of letters; None for any other, or if its lower case depends on more than each letter."""
        if word.isascii():
            return word.lower() if word.isalpha() else None
        lower = word.lower()
        if not (word.isalpha() and lower.isalpha() and unicodedata.is_normalized("NFC", word)) or "\u03a3" in word:
            return None
        return self._spell(lower)

    def _spell(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.byte_letters)

    def _parts(self, text: str) -> list[str]:
        """Ordinary text and special tokens in turn, starting and ending with text."""
        return self.special.split(text) if self.special else [text]

    def _split(self, text: str) -> tuple[str, list[tuple[str, tuple[int, int]]]]:
        """The text as the tokenizer normalises it, and its pieces with their places there."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return normal, self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)

    def characters(self, text: str) -> tuple[str, list[int]]:
        """The normalised text, and the tokens of its first 0, 1, 2, ... characters."""
        whole, counts, tail = "", [0], ""
        for i, part in enumerate(self._parts(text)):
            if i % 2:
                # Until it is complete, a special token is ordinary text that goes on from the piece before.
                before = counts[len(counts) - 1 - len(tail)]
                partial = self._ordinary(tail + part)[1][len(tail) : -1]
                counts += [before + n for n in partial] + [counts[-1] + 1]
                whole, tail = whole + part, ""
            else:
                normal, found, tail = self._ordinary(part)
                counts += [counts[-1] + n for n in found]
                whole += normal
        return whole, counts

    def _ordinary(self, text: str) -> tuple[str, list[int], str]:
        """Normalised text without special tokens, the tokens of its first 1, 2, ... characters, and a piece that ends it."""
        normal, pieces = self._split(text)
        counts: list[int] = []
        total, end = 0, 0
        for _, (start, end) in pieces:
            counts += [total] * (start - len(counts))
            piece = normal[start:end]
            found = self._piece(piece)
            if piece[0] == "'" and piece[1:].isalpha():
                # A shortened ending such as 're is one piece only when it is complete.
                found[1:-1] = [found[0] + n for n in self._piece(piece[1:])[:-1]]
            counts += [total + n for n in found]
            total = counts[-1]
        tail = normal[pieces[-1][1][0] :] if pieces and end == len(normal) else ""
        return normal, counts + [total] * (len(normal) - len(counts)), tail

    def _piece(self, piece: str) -> list[int]:
        """Tokens of the first 1, 2, ... characters of a piece."""
        ends = np.cumsum([len(c.encode()) for c in piece]) - 1
        found = self.counts.prefixes(self._spell(piece))
        return [found[e] for e in ends]


def _counter(definition: str) -> WordCounter:
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS[key] = WordCounter(definition)
    return _COUNTERS[key]


def tokenizer_path(name: str = TOKENIZER, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def prefix_counts(text: bytes, counter: WordCounter) -> np.ndarray:
    """Tokens of the first 0, 1, 2, ... words of the text. ``counter`` has learnt them."""
    words = text.split()
    counts = np.zeros(len(words) + 1, dtype=np.int64)
    np.cumsum(np.fromiter(map(counter.__getitem__, words), dtype=np.int64, count=len(words)), out=counts[1:])
    return counts


def count_tokens(documents: DataFrame, carry: list[str], limit: int = 2048, text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``carry``, ``n_bytes``, ``n_tokens`` and ``limit_words`` of every whole text.

    ``limit_words`` is how many leading words fit in ``limit`` tokens. Special tokens
    are counted where a text spells them, and none is added. A null text is empty.
    """
    definition = _definition(tokenizer)

    def scan_texts(texts: pa.Array) -> list:
        rows = [(len(t), int(c[-1]), int(np.searchsorted(c, limit, side="right")) - 1) for t, c in _prefixes(texts, definition)]
        return [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]

    return scan.map_texts(documents, text, carry, "n_bytes long, n_tokens long, limit_words long", scan_texts)


def prefix_table(documents: DataFrame, carry: list[str], text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``carry`` and ``prefix_tokens``: the tokens of the first 0, 1, 2, ... words of every text."""
    definition = _definition(tokenizer)

    def scan_texts(texts: pa.Array) -> list:
        return [scan.lists([c for _, c in _prefixes(texts, definition)], pa.int64())]

    return scan.map_texts(documents, text, carry, "prefix_tokens array<long>", scan_texts)


def character_table(documents: DataFrame, carry: list[str], text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """``carry``, ``normal_text`` and ``prefix_tokens``: the tokens of its first 0, 1, 2, ... characters.

    ``normal_text`` is the text as the tokenizer sees it. A null text is empty.
    """
    definition = _definition(tokenizer)

    def scan_texts(texts: pa.Array) -> list:
        found = [_counter(definition).characters(t or "") for t in texts.cast(pa.large_string()).to_pylist()]
        return [pa.array([t for t, _ in found], pa.string()), scan.lists([np.array(c) for _, c in found], pa.int64())]

    return scan.map_texts(documents, text, carry, "normal_text string, prefix_tokens array<long>", scan_texts)


def _definition(path: str | None) -> str:
    """The tokenizer's file as text, which travels with the job, so executors need no copy."""
    with open(path or tokenizer_path(), encoding="utf-8") as f:
        return f.read()


def _prefixes(texts: pa.Array, definition: str) -> list[tuple[bytes, np.ndarray]]:
    counter = _counter(definition)
    data = [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]
    # All words of the slice at once: more of them share prefixes.
    counter.learn(b" ".join(data).split())
    return [(t, prefix_counts(t, counter)) for t in data]
