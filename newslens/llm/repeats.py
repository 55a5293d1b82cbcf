"""Removing long passages that occur more than once, to the byte.

Every byte string of ``length`` bytes that begins at two places of the corpus is
removed wherever it stands. Comparing all suffixes of a corpus in one place doesn't
scale, so they are first dealt out: a string belongs to the least hash among its
substrings of half its length. Equal strings have the same one, and neighbouring
strings mostly do too, so a text falls into stretches of strings with one key. Keys
that occur once are done. Equal stretches count as one, with their number. Where a
key's stretches differ, their texts meet in one task: each shard of them gets a
Burrows-Wheeler transform, the transforms are merged, and the common prefixes that
come out of the merge tell which strings repeat.

A passage that many texts share in different surroundings gives one key more stretches
than a task can hold. The strings of such a key are dealt out once more, each by a
hash of all its bytes, and counted.

Texts are told apart by 64-bit hashes, so equal texts are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.llm.bwt_merge import equal_prefixes
from newslens.llm.near_duplicates import groups
from newslens.session import reliable_checkpoint, ship_package

LENGTH = 400
#: Bytes of text in a shard, and in the shards merged together unless one key needs more.
SHARD, TOGETHER = 64_000, 128_000
#: Bytes of stretches under one key that may meet in one task.
LARGE = 1_000_000


def _least_of_window(hashes: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours: least up to a block's end, least from the next one's start."""
    n = len(hashes)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = hashes
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _stretches(texts: pa.Array, length: int) -> list:
    """Per text: key, content hash, start and size of each stretch of strings with one key, and whether it may repeat within itself."""
    data, offsets = scan.text_buffer(texts)
    columns: list[list[np.ndarray]] = [[], [], [], [], []]
    content, half = scan.SpanHash(data), length // 2
    anchors, width = content.windows(half), length - half + 1
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        own = anchors[a : max(a, b - half + 1)]
        key = _least_of_window(own, width) if b - a >= length else own[:0]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        size = np.diff(np.append(start, len(key)))
        whole = content(a + start, a + start + size + length - 1) if len(key) else key
        again = np.zeros(len(start), dtype=bool)
        if len(key) and (ordered := np.sort(own))[1:][ordered[1:] == ordered[:-1]].size:
            # The text repeats half a string somewhere; a key found twice in a stretch may stand for two equal strings.
            for i, (s, n) in enumerate(zip(start.tolist(), size.tolist(), strict=True)):
                again[i] = np.count_nonzero(own[s : s + n + width - 1] == key[s]) > 1
        for column, values in zip(columns, (key[start].view(np.int64), whole.view(np.int64), start, size, again), strict=True):
            column.append(values)
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_())
    return [scan.lists(c, kind) for c, kind in zip(columns, kinds, strict=True)]


def _repeated_starts(rows: pa.Table, length: int) -> pa.Table:
    """Which strings of different stretches repeat: rows ``key``, ``content`` and the repeated ``starts`` in the stretch."""
    texts = rows.column("bytes").combine_chunks()
    data, offsets = scan.text_buffer(texts)
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(data), SHARD)), len(offsets) - 1))
    positions, group = equal_prefixes(data, offsets[cuts].tolist(), length)
    text = np.searchsorted(offsets, positions, side="right") - 1
    # Only strings inside a stretch count; a stretch found n times brings n of each.
    inside = positions + length <= offsets[text + 1]
    number = np.where(inside, rows.column("n").to_numpy()[text], 0)
    repeats = inside & (np.bincount(group, weights=number)[group] > 1)
    order = np.sort(positions[repeats])
    owner = np.searchsorted(offsets, order, side="right") - 1
    starts = np.split((order - offsets[owner]).astype(np.int32), np.searchsorted(owner, np.arange(1, len(texts))))
    return pa.table({"key": rows.column("key"), "content": rows.column("content"), "starts": scan.lists(starts, pa.int32())})


def repeated_strings(documents: DataFrame, text: str = "text", length: int = LENGTH, large: int = LARGE) -> DataFrame:
    """``text_key`` (xxhash64 of a text) and ``spans``: start and end, in bytes, of removable stretches that may overlap.

    Keys with more than ``large`` bytes of stretches have their strings counted one by one.
    Texts without a repeated string have no row. Null and short texts have none.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col(text).cast("string").alias("text")).where(F.octet_length("text") >= length)
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    fields = "key array<long>, content array<long>, start array<int>, size array<int>, inner array<boolean>"
    found = scan.map_texts(rows, "text", ["text_key"], fields, lambda texts: _stretches(texts, length))
    found = reliable_checkpoint(found)
    stretches = found.select("text_key", F.inline(F.arrays_zip("key", "content", "start", "size", "inner")))
    held = F.sum(F.col("size") + F.lit(length - 1)).alias("held")
    again = stretches.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"), F.max("inner").alias("inner"), held)
    differ = ((F.col("a") != F.col("b")) | F.col("inner")).alias("differ")
    again = again.where("n > 1 or inner").select("key", differ, (F.col("held") > large).alias("large"))
    shared = reliable_checkpoint(stretches.drop("inner").join(again, "key"))
    place = F.struct("text_key", "start", "size")
    contents = shared.groupBy("key", "content", "differ", "large").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    asked = contents.where("differ").select("key", "content", "n", "large", "place.*")
    parts = reliable_checkpoint(_cut_out(rows, asked, length))
    starts = _compare(parts.where("strings is null").drop("strings"), length).unionByName(_count(parts.where("strings is not null")))
    # A stretch found twice repeats as a whole; of the others, what the merge found.
    whole = contents.where("n > 1").select("key", "content", F.lit(None).cast("array<int>").alias("starts"))
    single = starts.join(contents.where("n = 1").select("key", "content"), ["key", "content"], "left_semi").where(F.size("starts") > 0)
    spans = F.when(F.col("starts").isNull(), F.array(F.struct(F.col("start").alias("a"), (F.col("start") + F.col("size") + length - 1).alias("b"))))
    spans = spans.otherwise(F.transform("starts", lambda s: F.struct((F.col("start") + s).alias("a"), (F.col("start") + s + length).alias("b"))))
    hit = shared.select("text_key", "key", "content", "start", "size").distinct().join(whole.unionByName(single), ["key", "content"])
    return hit.select("text_key", F.explode(spans).alias("s")).groupBy("text_key").agg(F.collect_list("s").alias("spans"))


def _cut_out(rows: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """``asked`` stretches with their ``bytes`` or, under a large key, the hashes of their ``strings``."""
    wanted = asked.groupBy("text_key").agg(F.collect_list(F.struct("key", "content", "n", "large", "start", "size")).alias("wanted"))

    def cut(texts: pa.Array, wanted: pa.Array) -> list:
        data, offsets = scan.text_buffer(texts)
        asked = wanted.to_pylist()
        hashes = scan.SpanHash(data).windows(length).view(np.int64) if any(w["large"] for ws in asked for w in ws) else None
        parts, strings = [], []
        for a, ws in zip(offsets.tolist(), asked, strict=False):
            spans = [(w["large"], a + w["start"], a + w["start"] + w["size"]) for w in ws]
            parts.append([None if large else data[start : end + length - 1].tobytes() for large, start, end in spans])
            strings.append([hashes[start:end] if large else None for large, start, end in spans])
        return [pa.array(parts, pa.list_(pa.binary())), pa.array(strings, pa.list_(pa.list_(pa.int64())))]

    # Of equal texts one is enough.
    texts = rows.join(wanted, "text_key").dropDuplicates(["text_key"])
    parts = scan.map_texts(texts, "text", ["wanted"], "bytes array<binary>, strings array<array<long>>", cut, also=["wanted"])
    return parts.select(F.inline(F.arrays_zip("wanted", "bytes", "strings"))).select("wanted.key", "wanted.content", "wanted.n", "bytes", "strings")


def _count(stretches: DataFrame) -> DataFrame:
    """``key``, ``content`` and the repeated ``starts`` of stretches found once, from the hashes of all ``strings``.

    However many stretches share a key, none of them have to meet.
    """
    strings = stretches.select("key", "content", "n", F.posexplode("strings").alias("start", "string"))
    # Written out, so that the join deals both sides anew and can split a string that is everywhere.
    again = reliable_checkpoint(strings.groupBy("key", "string").agg(F.sum("n").alias("n")).where("n > 1").select("key", "string"))
    hit = strings.where("n = 1").join(again, ["key", "string"], "left_semi")
    return hit.groupBy("key", "content").agg(F.collect_list("start").alias("starts"))


def _compare(stretches: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for group in groups(batches, ["key"]):
            held.append(group)
            size += group.nbytes
            if size >= TOGETHER:
                yield from _repeated_starts(pa.concat_tables(held), length).to_batches()
                held, size = [], 0
        if held:
            yield from _repeated_starts(pa.concat_tables(held), length).to_batches()

    ordered = stretches.repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "key long, content long, starts array<int>")


def cut_repeats(documents: DataFrame, carry: list[str], text: str = "text", length: int = LENGTH, large: int = LARGE) -> DataFrame:
    """``carry``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``left`` (the remaining bytes) of every text.

    A null text is empty. All occurrences go, the first one included; what is left of
    a text is joined and not looked at again.
    """
    spans = repeated_strings(documents, text, length, large)
    rows = documents.select(*carry, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_body"))
    rows = rows.withColumn("_key", F.xxhash64("_body")).join(spans.withColumnRenamed("text_key", "_key"), "_key", "left")

    def cut(texts: pa.Array, spans: pa.Array) -> list:
        out = []
        for data, found in zip(texts.cast(pa.large_binary()).to_pylist(), spans, strict=True):
            if not found.is_valid:
                out.append((len(data), 0, 0, data))
                continue
            a, b = (found.values.field(i).to_numpy() for i in (0, 1))
            gone = scan.covered(a, b, len(data))
            first, _ = scan.runs(gone, np.array([0, len(data)]))
            out.append((len(data), int(gone.sum()), len(first), np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return [pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)]

    return scan.map_texts(rows, "_body", carry, "n_bytes long, n_removed long, n_spans long, left binary", cut, also=["spans"])
