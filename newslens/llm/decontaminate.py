"""Finding and removing benchmark passages in training texts.

Benchmark items are cut into windows of ten words. Every shard of the training
texts gets an FM-index, in which all windows are searched backwards at once. Only
runs of words that the benchmark uses, long enough for a window, enter the index:
no window can lie anywhere else. Words inside an occurrence are hit, overlapping
occurrences together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.llm.fm_index import FMIndex

WORD = scan.byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
#: Benchmark text that one pass over the training texts searches for.
BLOCK_BYTES = 16 << 20


@dataclass
class Phrases:
    """The windows of a block of items."""

    vocabulary: np.ndarray  # sorted hashes of all words
    windows: dict[int, np.ndarray]  # by length, a row of word numbers for each different window
    owners: dict[int, tuple[np.ndarray, np.ndarray]]  # by length: where each window's items begin, and the items
    items: list[str | None]


def phrases(items: pa.Array, texts: pa.Array, width: int) -> Phrases:
    """The windows of ``width`` words of all items; a shorter item is one window, an empty one none."""
    s = scan.Scan(texts, WORD, lower=True)
    vocabulary, words = np.unique(s.word_hashes(), return_inverse=True)
    found: dict[int, tuple[list, list]] = {}
    for item, (a, n) in enumerate(zip(s.first.tolist(), s.n_words.tolist(), strict=False)):
        if n:
            rows = np.lib.stride_tricks.sliding_window_view(words[a : a + n], min(n, width))
            kept = found.setdefault(min(n, width), ([], []))
            kept[0].append(rows)
            kept[1].append(np.full(len(rows), item))
    windows, owners = {}, {}
    for length, (rows, owner) in found.items():
        windows[length], which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate(owner)]), axis=1)
        owners[length] = np.searchsorted(pairs[0], np.arange(len(windows[length]) + 1)), pairs[1]
    return Phrases(vocabulary, windows, owners, [None if x is None else str(x) for x in items.to_pylist()])


def _blocks(benchmark: DataFrame, item: str, text: str, width: int) -> Iterator[Phrases]:
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for i in range(blocks):
        mine = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == i) if blocks > 1 else rows
        table = mine.toArrow()
        yield phrases(*(table.column(c).combine_chunks() for c in ("item", "text")), width)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, carry: list[str],
    text: str = "text", item: str = "item_id", item_text: str = "text", width: int = 10,
) -> DataFrame:
    """``carry``, ``n_words``, ``hit_words`` (numbers of the words in a benchmark window) and ``items`` (whose windows occur).

    A null text has no words. A large benchmark is searched in blocks, one pass
    over the texts for each. Items without an id still hit words but aren't named.
    """
    names = {c: f"_{i}" for i, c in enumerate(dict.fromkeys([*carry, text]))}
    own, body = list(names.values()), names[text]
    out = documents.select(*[F.col(c).alias(n) for c, n in names.items()], F.lit(0).cast("long").alias("n_words"),
                           F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items"))
    for block in _blocks(benchmark, item, item_text, width):
        found = scan.map_texts(
            out, body, [*own, "hit_words", "items"], "n_words long, _hit array<int>, _items array<string>",
            lambda texts, block=block: _search(texts, block),
        )
        out = found.select(*own, "n_words", F.array_union("hit_words", "_hit").alias("hit_words"),
                           F.array_union("items", "_items").alias("items"))
    return out.select(*[F.col(names[c]).alias(c) for c in carry], "n_words", "hit_words", "items")


def _search(texts: pa.Array, block: Phrases) -> list:
    s = scan.Scan(texts, WORD, lower=True)
    hit = np.zeros(len(s.starts), dtype=bool)
    doc_item = np.zeros((2, 0), dtype=np.int64)
    if block.windows and len(s.starts):
        words = s.word_hashes()
        number = np.minimum(np.searchsorted(block.vocabulary, words), len(block.vocabulary) - 1)
        known = block.vocabulary[number] == words
        start, end = scan.runs(known, s.first)
        long = end - start >= min(block.windows)
        start, end = start[long], end[long]
        if len(start):
            # The runs one after another, each followed by a symbol that no window has.
            size = end - start + 1
            origin = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            symbols = number[np.minimum(origin, len(number) - 1)]
            symbols[np.cumsum(size) - 1] = len(block.vocabulary)
            index = FMIndex(symbols, len(block.vocabulary) + 1)
            for length, windows in block.windows.items():
                which, at = index.search(windows)
                at = origin[at]
                hit |= scan.covered(at, at + length, len(hit))
                begins, owner = block.owners[length]
                pairs = np.unique(np.stack([s.doc[at], which]), axis=1)
                n = begins[pairs[1] + 1] - begins[pairs[1]]
                named = owner[np.repeat(begins[pairs[1]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                doc_item = np.unique(np.concatenate([doc_item, np.stack([np.repeat(pairs[0], n), named])], axis=1), axis=1)
    at = np.flatnonzero(hit)
    hits = np.split((at - s.first[s.doc[at]]).astype(np.int32), np.searchsorted(at, s.first[1:-1])) if s.n > 1 else [at.astype(np.int32)]
    items: list[list[str]] = [[] for _ in range(s.n)]
    for doc, item in doc_item.T.tolist():
        if block.items[item] is not None:
            items[doc].append(block.items[item])
    return [s.n_words, scan.lists(hits, pa.int32()), pa.array(items, pa.list_(pa.string()))]


def cut_words(texts: pa.Array, hit_words: pa.Array) -> list:
    """The texts without their hit words; what stands between two hit words goes too."""
    out = []
    for text, hit in zip(texts.to_pylist(), hit_words.to_pylist(), strict=True):
        if hit:
            s = scan.Scan(pa.array([text]), WORD)
            flags = np.zeros(len(s.starts), dtype=bool)
            flags[hit] = True
            first, last = scan.runs(flags, np.array([0, len(flags)]))
            data, at, parts = text.encode(), 0, []
            for a, b in zip(s.starts[first].tolist(), s.ends[last - 1].tolist(), strict=True):
                parts.append(data[at:a])
                at = b
            text = b"".join([*parts, data[at:]]).decode()
        out.append(text)
    return [pa.array(out, pa.string())]


def remove_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without benchmark passages, with the same columns.

    Texts without a passage stay as they are. A document of which no word is left goes.
    """
    names = {c: f"d{i}" for i, c in enumerate(documents.columns)}
    body = names[text]
    found = find_passages(documents.toDF(*names.values()), benchmark, list(names.values()), body, **options)
    left = found.where((F.size("hit_words") == 0) | (F.size("hit_words") < F.col("n_words")))
    others = [n for n in names.values() if n != body]
    clean = scan.map_texts(left, body, others, "clean string", cut_words, also=["hit_words"])
    return clean.select(*[F.col("clean" if n == body else n).alias(c) for c, n in names.items()])
