"""Term dictionaries, bags of words and TF-IDF weights over token lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.rank import ordered_index


def term_counts(docs: DataFrame, key: str = "article_id", tokens_col: str = "tokens") -> DataFrame:
    """(key, term, count) occurrences per document."""
    return docs.select(key, F.explode(tokens_col).alias("term")).groupBy(key, "term").agg(
        F.count(F.lit(1)).alias("count")
    )


def term_dictionary(
    docs: DataFrame, top_n: int = 0, key: str = "article_id", tokens_col: str = "tokens", counts: DataFrame | None = None,
    no_below: int = 1, no_above: float | None = None,
) -> DataFrame:
    """(term, term_id, doc_freq, freq) with ids 0..V-1 in ascending term order.

    Terms of fewer than ``no_below`` or more than ``no_above`` documents are removed, then
    the ``top_n`` with the highest doc_freq. ``counts`` may pass in ``term_counts(docs)``.
    """
    counts = counts if counts is not None else term_counts(docs, key, tokens_col)
    stats = counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("freq")
    )
    stats = stats.where(F.col("doc_freq") >= no_below)
    if no_above is not None:
        stats = stats.where(F.col("doc_freq") <= no_above)
    if top_n > 0:
        drop = stats.orderBy(F.desc("doc_freq"), F.asc("term")).limit(top_n).select("term")
        stats = stats.join(drop, "term", "left_anti")
    ranked = ordered_index(stats, ["term"], name="_pos")
    return ranked.select("term", (F.col("_pos") - 1).cast("int").alias("term_id"), "doc_freq", "freq")


def bag_of_words(
    docs: DataFrame, dictionary: DataFrame, key: str = "article_id", tokens_col: str = "tokens",
    counts: DataFrame | None = None,
) -> DataFrame:
    """(key, term_id, count) for dictionary terms; unknown terms dropped. ``counts`` may pass in ``term_counts(docs)``."""
    counts = counts if counts is not None else term_counts(docs, key, tokens_col)
    return counts.join(dictionary.select("term", "term_id"), "term").select(
        key, "term_id", "count"
    )


def tfidf(
    docs: DataFrame, dictionary: DataFrame, key: str = "article_id", tokens_col: str = "tokens",
    counts: DataFrame | None = None, n_docs: int | None = None,
) -> DataFrame:
    """(key, term_id, weight): count * log2(N / doc_freq), L2-normalised per document; zeros dropped.

    ``counts`` (``term_counts(docs)``) and ``n_docs`` (documents with a token
    list) may be passed in when the caller already has them.
    """
    if n_docs is None:
        n_docs = docs.where(F.col(tokens_col).isNotNull()).count()
    counts = counts if counts is not None else term_counts(docs, key, tokens_col)
    raw = counts.join(dictionary.select("term", "term_id", "doc_freq"), "term").select(
        key, "term_id", (F.col("count") * F.log2(F.lit(float(n_docs)) / F.col("doc_freq"))).alias("w")
    ).where(F.col("w") != 0)
    norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm")).where(F.col("norm") > 0)
    return raw.join(norms, key).select(key, "term_id", (F.col("w") / F.col("norm")).alias("weight"))
