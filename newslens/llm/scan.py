"""Vectorised scans of text columns inside Arrow batches.

``map_texts`` applies a NumPy function to a text column while other columns
pass through. ``Scan`` splits the texts of one slice into words and hashes any
span of them from prefix sums, so a scan costs a fixed number of passes over the
bytes however many words, lines or windows are asked for. Null texts are read as
empty. A slice holds at least one whole text, and a text is never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newslens.session import ship_package

SLICE_BYTES = 500_000


def byte_class(spec: bytes) -> np.ndarray:
    """A table of 256 flags, true for the bytes in ``spec``."""
    table = np.zeros(256, dtype=bool)
    table[list(spec)] = True
    return table


WHITE_SPACE = b" \t\n\x0b\f\r"
NOT_SPACE = ~byte_class(WHITE_SPACE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the SplitMix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept for later slices."""
    have = _POWERS.get(base)
    if have is None or len(have) <= n:
        grown = np.full(max(n, SLICE_BYTES) + 1, base, dtype=np.uint64)
        grown[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(grown)
    return have[: n + 1]


class SpanHash:
    """Hashes of any byte spans of one buffer, equal for equal bytes wherever they lie."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        values = (_LOWER_VALUES if lower else _BYTE_VALUES)[data]
        values *= _powers(_BASE, len(data))[:-1]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(values, out=self._sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self._sums) - 1)
        return (self._sums[end] - self._sums[start]) * inverse[start]

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))

    def windows(self, width: int) -> np.ndarray:
        """Hashes of all windows of ``width`` bytes, by start."""
        n = max(0, len(self._sums) - width)
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self._sums) - 1)
        return mix((self._sums[width:] - self._sums[:n]) * inverse[:n])


class Scan:
    """Bytes, offsets and words of a slice of texts."""

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        self.data, self.offsets = text_buffer(texts)
        self.n = len(texts)
        self.hash = SpanHash(self.data, lower)
        starts, ends = runs(word_bytes[self.data], self.offsets)
        self.starts, self.ends = starts, ends
        #: The words of text i are first[i] to first[i + 1].
        self.first = np.searchsorted(starts, self.offsets)
        self.n_words = np.diff(self.first)
        self.doc = np.repeat(np.arange(self.n), self.n_words)

    def word_hashes(self) -> np.ndarray:
        return self.hash(self.starts, self.ends)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """The number of set flags (one per byte) in each text."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return np.diff(sums[self.offsets])

    def per_text_words(self, values: np.ndarray) -> np.ndarray:
        """The sum over each text of one value per word."""
        sums = np.zeros(len(values) + 1, dtype=np.int64)
        np.cumsum(values, out=sums[1:])
        return np.diff(sums[self.first])

    def window_hashes(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Start words of all windows of ``width`` words inside one text, and the windows' hashes."""
        n = len(words) - width + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        total = words[:n].copy()
        for j in range(1, width):
            total *= np.uint64(_BASE)
            total += words[j : j + n]
        inside = np.flatnonzero(self.doc[:n] == self.doc[width - 1 :])
        return inside, mix(total[inside])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (and the last ends)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set flags, cut where a text begins."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    starts[first], ends[last] = inside[first], inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def repeated(keys: np.ndarray) -> np.ndarray:
    """Flags of the values that occur at least twice."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def covered(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Flags of the positions 0 to n - 1 that lie in a span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts that hold about ``limit`` bytes, or one longer text."""
    sizes = np.diff(text_buffer(texts)[1])
    start = total = 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def lists(values: Sequence[np.ndarray | list], kind: pa.DataType) -> pa.Array:
    """An Arrow list column of one array per row."""
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate([np.asarray(v) for v in values]) if ends[-1] else []
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, kind))


def map_texts(
    df: DataFrame,
    text: str,
    carry: Sequence[str],
    fields: str,
    scan: Callable[..., list],
    also: Sequence[str] = (),
) -> DataFrame:
    """``carry`` columns of each row, and the columns ``fields`` that ``scan`` gives for its text.

    ``scan`` takes an Arrow array of texts, and one of each column in ``also``, and
    returns one array per field.
    ``fields`` is a DDL string. Rows keep their number; none is dropped. What is both
    carried and scanned is sent to Python once.
    """
    ship_package(df.sparkSession)
    sent = list(carry)
    inputs = []
    for column in (text, *also):
        if column not in sent or column == text and df.schema[column].dataType != T.StringType():
            sent.append(column)
            inputs.append(len(sent) - 1)
        else:
            inputs.append(sent.index(column))
    cast = [F.col(c).cast("string").alias(f"_in{i}") if c == text else F.col(c).alias(f"_in{i}") for i, c in enumerate(sent) if i >= len(carry)]
    source = df.select(*carry, *cast)
    schema = T.StructType([*source.schema.fields[: len(carry)], *T.StructType.fromDDL(fields).fields])
    names, n_kept = schema.fieldNames(), len(carry)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(inputs[0])):
                columns = [c.slice(a, b - a) for c in batch.columns]
                kept, given = columns[:n_kept], [columns[i] for i in inputs]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in scan(*given)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=names)
            # Workers wait between tasks, and would hold on to what a batch took.
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)
