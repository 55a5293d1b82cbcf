"""Token ids of texts, packed into rows of equal length.

Texts are encoded with a byte-pair vocabulary and end with an end token. A text
longer than a row is cut into full rows and a rest, so nothing is lost. Best-fit
decreasing then places the pieces, longest first, each in the row whose free space
fits it most tightly. A segment tree over the free lengths finds that row in a
number of steps that grows with the logarithm of the row length. Each task packs
its texts in groups of bounded size.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.session import ship_package

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTH = 2048
#: Tokens packed together; this bounds a task's memory.
GROUP_TOKENS = 4_000_000
#: Words a worker remembers before it starts anew.
REMEMBERED = 500_000
SCHEMA = (
    "ids binary, positions binary, n_tokens int, segment_ends array<int>, "
    "doc_ids array<long>, doc_starts array<long>"
)
_ENCODERS: dict[int, Encoder] = {}


class Encoder(dict):
    """Two-byte token ids by word; the ids cover the space before the word too."""

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.end = len(table)
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        ids = self[word] = self._ids(f" {word.decode()}")
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), dtype="<u2").tobytes()

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of the text and the end token."""
        if b"  " in text or text.endswith(b" "):
            # A run of spaces is split by what follows it, so such a text is encoded whole.
            ids = self._ids(text.decode())
        else:
            first, *rest = text.split(b" ")
            ids = self._ids(first.decode()) + b"".join(map(self.__getitem__, rest))
        return np.append(np.frombuffer(ids, dtype="<u2"), np.uint16(self.end))


def _encoder(ranks: bytes) -> Encoder:
    key = hash(ranks)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(ranks)
    return _ENCODERS[key]


class FreeSpace:
    """Open rows by free length, with a segment tree that finds the tightest fit."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """A row with the least free length of at least ``size``, and that length."""
        node = size + self.leaves
        while not self.any[node]:
            # Up to the first subtree further right that holds a row, or out of the tree.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        if not self.rows[free]:
            self.any[node] = 0
            while node > 1 and not (self.any[node] or self.any[node ^ 1]):
                node >>= 1
                self.any[node] = 0
        return free, row


def best_fit(sizes: np.ndarray, width: int) -> list[list[int]]:
    """The pieces in each row, by best-fit decreasing; no piece is longer than ``width``."""
    space, rows = FreeSpace(width), []
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        found = space.take(size)
        free, row = found or (width, len(rows))
        if found is None:
            rows.append([])
        rows[row].append(piece)
        if free > size:
            space.put(free - size, row)
    return rows


def pack(documents: DataFrame, width: int = WIDTH, text: str = "text", doc_id: str = "doc_id", ranks: str | None = None) -> DataFrame:
    """Rows of ``width`` token ids with the bounds of the texts inside.

    ``ids`` and ``positions`` hold ``width`` little-endian 16-bit numbers; positions
    start again at 0 with each segment, and free places at the end have the end
    token. ``segment_ends`` are the cumulative lengths, from 0 to ``n_tokens``.
    ``doc_ids`` and ``doc_starts`` say whose tokens a segment has, and from which
    token of that text on. A null or empty text is one end token; no rows give no rows.
    """
    if not 0 < width < 1 << 16:
        raise ValueError("width must fit 16 bits")
    ship_package(documents.sparkSession)
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        table = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(table)
        held: list[tuple[int | None, np.ndarray]] = []
        size = 0
        for batch in batches:
            for a, b in scan.text_slices(batch.column(1)):
                ids, texts = batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a).cast(pa.large_binary())
                for doc, data in zip(ids.to_pylist(), texts.to_pylist(), strict=True):
                    held.append((doc, encoder.encode(data or b"")))
                    size += len(held[-1][1])
                if size > GROUP_TOKENS:
                    yield from _rows(held, width, encoder.end)
                    held, size = [], 0
        if held:
            yield from _rows(held, width, encoder.end)

    return documents.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(run, SCHEMA)


def _rows(texts: list[tuple[int | None, np.ndarray]], width: int, end: int) -> Iterator[pa.RecordBatch]:
    pieces = [(doc, at, ids[at : at + width]) for doc, ids in texts for at in range(0, len(ids), width)]
    packed = best_fit(np.array([len(ids) for _, _, ids in pieces]), width)
    for first in range(0, len(packed), 1000):
        out = []
        for row in packed[first : first + 1000]:
            mine = [pieces[i] for i in row]
            sizes = [len(ids) for _, _, ids in mine]
            used = sum(sizes)
            ids = np.full(width, end, dtype="<u2")
            ids[:used] = np.concatenate([ids for _, _, ids in mine])
            positions = np.zeros(width, dtype="<u2")
            positions[:used] = np.concatenate([np.arange(n) for n in sizes])
            ends = np.cumsum([0, *sizes]).tolist()
            out.append((ids.tobytes(), positions.tobytes(), used, ends, [d for d, _, _ in mine], [s for _, s, _ in mine]))
        kinds = (pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        columns = [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["ids", "positions", "n_tokens", "segment_ends", "doc_ids", "doc_starts"])


def write_packed(documents: DataFrame, path: str, **options) -> None:
    """Write the packed rows as Parquet."""
    pack(documents, **options).write.parquet(path)
