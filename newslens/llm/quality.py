"""Quality rules for texts, and verdicts on the hosts they come from.

A text fails on its own when it has too few words or repeats itself too much.
Failures are then counted per host, each host's failure rate is shrunk towards
the rate of all hosts by a beta prior fitted to the hosts themselves, and the
documents of a host whose shrunk rate is too high are rejected together. A host
with few documents stays near the common rate, so it isn't judged on chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan

SYMBOLS = scan.byte_class(b"#*$%&|<>")
MEASURES = "n_words long, n_symbols long, word_chars long, n_dup_lines long, n_repeat_words long"
WINDOW = 8


def measure(documents: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text.

    A null or empty text has zeros. ``n_dup_lines`` counts the lines holding a
    word that equal an earlier line of the text; ``n_repeat_words`` the words in
    any window of eight words that the text holds at least twice.
    """
    return scan.map_texts(documents, text, carry, MEASURES, _measures)


def _measures(texts: pa.Array) -> list:
    s = scan.Scan(texts)
    in_word = scan.NOT_SPACE[s.data]
    chars = s.per_text(in_word & ((s.data & 0xC0) != 0x80))
    words = s.word_hashes()
    start, key = s.window_hashes(words, WINDOW)
    again = start[scan.repeated(key ^ scan.mix(s.doc[start].astype(np.uint64)))]
    in_window = scan.covered(again, again + WINDOW, len(words))
    return [s.n_words, s.per_text(SYMBOLS[s.data]), chars, _repeated_lines(s), s.per_text_words(in_window)]


def _repeated_lines(s: scan.Scan) -> np.ndarray:
    start, end = scan.runs(s.data != 10, s.offsets)
    with_word = np.searchsorted(s.starts, start) < np.searchsorted(s.starts, end)
    start, end = start[with_word], end[with_word]
    doc = np.searchsorted(s.offsets, start, side="right") - 1
    _, first = np.unique(s.hash(start, end) ^ scan.mix(doc.astype(np.uint64)), return_index=True)
    return np.bincount(doc, minlength=s.n) - np.bincount(doc[first], minlength=s.n)


def fails(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    """Whether a measured text fails by itself."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_verdicts(judged: DataFrame, host: str, failed: str, max_failure_rate: float = 0.5) -> DataFrame:
    """One row per host: documents, failures, shrunk failure rate and whether it is kept.

    ``judged`` has a row per document. The beta prior's mean is the failure rate
    of all documents; its weight follows from how much more the hosts' rates vary
    than chance alone would make them. Null is a host of its own. Without rows
    the result is empty.
    """
    hosts = judged.groupBy(host).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(failed).cast("long")).alias("f"))
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum("f").alias("f"),
        F.sum(F.col("n") * F.col("n").cast("double")).alias("nn"),
        F.sum(F.col("f") * F.col("f") / F.col("n")).alias("ff"),
    ).first()
    mean, weight = _prior(total.hosts, total.n or 0, total.f or 0, total.nn or 0.0, total.ff or 0.0)
    rate = (F.col("f") + mean * weight) / (F.col("n") + weight)
    return hosts.select(
        F.col(host).alias("host"), F.col("n").alias("n_documents"), F.col("f").alias("n_failed"),
        rate.alias("failure_rate"), (rate <= max_failure_rate).alias("host_kept"),
    )


def _prior(hosts: int, n: int, f: int, nn: float, ff: float) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, by moments."""
    mean = f / n if n else 0.0
    noise = mean * (1 - mean)
    room = n - nn / n - (hosts - 1) if n else 0.0
    if noise <= 0 or room <= 0:
        return mean, 1.0
    likeness = (ff - n * mean * mean - noise * (hosts - 1)) / (noise * room)
    likeness = min(max(likeness, 1e-4), 0.5)
    return mean, (1 - likeness) / likeness


def judge(measured: DataFrame, host: str, verdicts: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: its own rules passed and its host is kept."""
    hosts = verdicts.select(F.col("host").alias("_host"), "host_kept")
    return (
        measured.withColumn("base_failed", fails())
        .join(hosts, F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))
        .drop("_host", "host_kept")
    )


def keep_good(documents: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they were."""
    # Neutral names, so that no column of the documents clashes with a measure.
    names = {c: f"_{i}" for i, c in enumerate(documents.columns)}
    rows, host, text = documents.toDF(*names.values()), names[host], names[text]
    judged = measure(rows, [host], text).withColumn("failed", fails())
    verdicts = host_verdicts(judged, host, "failed")
    kept = judge(measure(rows, rows.columns, text), host, verdicts).where("kept")
    return kept.select(*[F.col(own).alias(c) for c, own in names.items()])
