"""Topic tables: top terms per slice, term trajectories, drift, moving terms, prevalence.

A topic table has rows (topic, slice_id, term, prob); document shares have
rows (doc_id, topic, share). Both come from a fitted topic model or from any
other per-slice term distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def topic_top_terms(topics: DataFrame, top: int = 35) -> DataFrame:
    """(topic, slice_id, rank, term, prob, prob3): best ``top`` terms per topic and slice."""
    order = Window.partitionBy("topic", "slice_id").orderBy(F.desc("prob"), F.asc("term"))
    ranked = topics.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("topic", "slice_id", "rank", "term", "prob", F.round("prob", 3).alias("prob3"))


def term_trajectory(topics: DataFrame, slices: DataFrame, topic, terms: Sequence[str], top: int = 1000) -> DataFrame:
    """(slice_id, term, prob) for every slice and asked term; 0 outside the slice's top list."""
    ranked = topic_top_terms(topics.where(F.col("topic") == F.lit(topic)), top).select("slice_id", "term", "prob")
    asked = F.array(*[F.lit(t) for t in dict.fromkeys(terms)]).cast("array<string>")
    grid = slices.select("slice_id").distinct().select("slice_id", F.explode(asked).alias("term"))
    return grid.join(ranked, ["slice_id", "term"], "left").select(
        "slice_id", "term", F.coalesce("prob", F.lit(0.0)).alias("prob")
    )


def _adjacent_slices(topics: DataFrame) -> DataFrame:
    """(topic, from_slice, to_slice) for consecutive slices in which the topic has terms."""
    present = topics.select("topic", "slice_id").distinct()
    nxt = F.lead("slice_id").over(Window.partitionBy("topic").orderBy("slice_id"))
    return present.select("topic", F.col("slice_id").alias("from_slice"), nxt.alias("to_slice")).where(
        F.col("to_slice").isNotNull()
    )


def _paired(topics: DataFrame) -> DataFrame:
    """(topic, from_slice, to_slice, term, p, q) over the union of both slices' terms, missing as 0."""
    pairs = _adjacent_slices(topics)
    p = topics.select("topic", F.col("slice_id").alias("from_slice"), "term", F.col("prob").alias("p"))
    q = topics.select("topic", F.col("slice_id").alias("to_slice"), "term", F.col("prob").alias("q"))
    left = pairs.join(p, ["topic", "from_slice"])
    right = pairs.join(q, ["topic", "to_slice"])
    both = left.join(right, ["topic", "from_slice", "to_slice", "term"], "full_outer")
    return both.select(
        "topic", "from_slice", "to_slice", "term", F.coalesce("p", F.lit(0.0)).alias("p"), F.coalesce("q", F.lit(0.0)).alias("q")
    )


def topic_drift(topics: DataFrame) -> DataFrame:
    """(topic, from_slice, to_slice, distance): Hellinger distance between consecutive slices."""
    diff = F.pow(F.sqrt("p") - F.sqrt("q"), 2)
    return _paired(topics).groupBy("topic", "from_slice", "to_slice").agg(
        F.least(F.sqrt(F.sum(diff) / 2), F.lit(1.0)).alias("distance")
    )


def moving_terms(topics: DataFrame, k: int = 10) -> DataFrame:
    """(topic, to_slice, direction, rank, term, change): largest rises and falls between consecutive slices."""
    changes = _paired(topics).select("topic", "to_slice", "term", (F.col("q") - F.col("p")).alias("change"))
    moved = changes.where(F.col("change") != 0).withColumn(
        "direction", F.when(F.col("change") > 0, "up").otherwise("down")
    )
    order = Window.partitionBy("topic", "to_slice", "direction").orderBy(F.desc(F.abs("change")), F.asc("term"))
    ranked = moved.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("topic", "to_slice", "direction", "rank", "term", "change")


def topic_prevalence(doc_topics: DataFrame, doc_slices: DataFrame, key: str = "article_id") -> DataFrame:
    """(slice_id, topic, share): mean topic share among the documents of each slice."""
    return doc_topics.join(doc_slices.select(key, "slice_id"), key).groupBy("slice_id", "topic").agg(
        F.avg("share").alias("share")
    )


def label_topics(topics: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach ``name`` from a (topic, name) table; unnamed topics keep a null name."""
    return topics.join(labels.select("topic", "name"), "topic", "left")
