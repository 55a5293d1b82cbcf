"""Sentence-level reuse of a translation memory.

Documents are split into sentences; only distinct normalised sentences meet
the memory (a join), hits are replaced by their stored translation, misses are
flagged (and can be sent to a model with ``batch_infer``), and each document
is reassembled in sentence order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.functions.text import WS_CLASS, strip_ws
from newslens.operators.text import sentence_rows


def sentence_key(c: Column) -> Column:
    """Memory lookup key: lowercased, trimmed, inner white space collapsed."""
    return F.lower(F.regexp_replace(strip_ws(c), rf"{WS_CLASS}+", " "))


def apply_memory(docs: DataFrame, memory: DataFrame, key: str = "article_id", text: str = "body") -> DataFrame:
    """(key, src_lang, dst_lang, translated, sentences, hits, misses).

    ``docs``: (key, src_lang, dst_lang, text); ``memory``: (src_lang, dst_lang, source, target).
    Missed sentences are kept as written and listed in ``missed``.
    """
    sents = sentence_rows(docs, key, text).join(docs.select(key, "src_lang", "dst_lang"), key)
    sents = sents.withColumn("_k", sentence_key(F.col("sentence")))
    mem = memory.select("src_lang", "dst_lang", sentence_key(F.col("source")).alias("_k"), "target").dropDuplicates(
        ["src_lang", "dst_lang", "_k"]
    )
    looked = sents.select("src_lang", "dst_lang", "_k").distinct().join(mem, ["src_lang", "dst_lang", "_k"], "left")
    j = sents.join(looked, ["src_lang", "dst_lang", "_k"], "left")
    hit = F.col("target").isNotNull()
    per = j.groupBy(key, "src_lang", "dst_lang").agg(
        F.sort_array(F.collect_list(F.struct("sent_id", F.coalesce("target", "sentence").alias("s")))).getField("s").alias("_out"),
        F.count(F.lit(1)).alias("sentences"),
        F.sum(hit.cast("int")).alias("hits"),
        F.sort_array(F.collect_list(F.when(~hit, F.struct("sent_id", "sentence")))).getField("sentence").alias("missed"),
    )
    return per.select(
        key, "src_lang", "dst_lang", F.array_join("_out", " ").alias("translated"), "sentences",
        F.col("hits").cast("bigint").alias("hits"), (F.col("sentences") - F.col("hits")).alias("misses"), "missed",
    )
