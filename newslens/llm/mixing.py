"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated as often as
the source may be repeated. A document's virtual finish time is the number of
tokens its source has sent by then, divided by the source's target. Taking the
documents of all sources in the order of their finish times serves every source
in proportion to its target, and the mix ends where the budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm.identity import row_id
from newslens.llm.running import running_sum
from newslens.session import reliable_checkpoint

WEIGHTS = (3, 1, 2)


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_totals(sized: DataFrame) -> DataFrame:
    """Tokens per source."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def cycled_weights(totals: DataFrame, weights: tuple = WEIGHTS) -> DataFrame:
    """``weights`` dealt out in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def fair_targets(weighted: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target``: the source's share of ``budget`` by weight, at most ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight, until none is
    above its limit. Sources are ranked by how soon they are full, so one pass
    finds the level at which all others share. There is one row per source.
    """
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    soonest = Window.orderBy("_fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy("_fill", F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    level = (F.lit(float(budget)) - F.coalesce(F.sum("_limit").over(soonest), F.lit(0.0))) / F.sum("weight").over(rest)
    steps = weighted.withColumn("_limit", limit).withColumn("_fill", F.col("_limit") / F.col("weight")).withColumn("_level", level)
    # Once a source isn't full at its level, neither is any later one, and they all share that level.
    shared = F.min(F.when(F.col("_fill") > F.col("_level"), F.struct("_fill", "_level"))).over(Window.partitionBy())["_level"]
    target = F.least("_limit", F.coalesce(shared * F.col("weight"), F.col("_limit")))
    return steps.withColumn("target", target).drop("_limit", "_fill", "_level")


def mix(sized: DataFrame, targets: DataFrame, max_repeats: int, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    ``sized`` has ``doc_id``, ``source`` and ``size``; ``targets`` a row per source.
    Rows of size 0 take no room and aren't taken. Only whole documents are taken,
    so a source's words may miss its target by about one document. The order
    depends on the ids and ``seed`` alone, so reruns agree. An empty table stays empty.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    shuffled = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    queued = running_sum(sized, "size", shuffled, ["source"], "sent")
    goals = targets.select(F.col("source").alias("_source"), "source_size", "target")
    queued = queued.join(goals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rounds = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    finish = F.try_divide(F.col("sent") + F.col("round") * F.col("source_size"), F.col("target"))
    sent = queued.where("size > 0").select("doc_id", "size", "sent", "source_size", "target", F.explode(rounds).alias("round"))
    sent = running_sum(sent.select("doc_id", "size", finish.alias("finish")), "size", [F.col("finish"), F.col("doc_id"), F.col("size")])
    over = sent.where(F.col("total") > budget).agg(F.min("finish")).first()[0]
    taken = (
        F.aggregate(
            rounds, F.lit(0),
            lambda n, r: n + F.when(F.try_divide(F.col("sent") + r * F.col("source_size"), F.col("target")) < F.lit(over), 1).otherwise(0),
        )
        if over is not None
        else F.lit(max_repeats)
    )
    return queued.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(0)).drop("sent")


def mix_documents(documents: DataFrame, share: float = 1.5, max_repeats: int = 2, weights: tuple = WEIGHTS) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``copies`` of every document in a mix.

    The mix has ``share`` times the words of all documents. A null text has size 0.
    """
    # Words are counted once: the totals, the queues and the result all need them.
    sized = reliable_checkpoint(documents.select("doc_id", "source", word_count("text").alias("size")))
    totals = source_totals(sized)
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    return mix(sized, fair_targets(cycled_weights(totals, weights), budget, max_repeats), max_repeats)


def mixed_corpus(documents: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their columns as they were.

    Rows that share an id and a size are dealt alike, as are rows without an id that
    share source and text.
    """
    own = row_id("doc_id", "source", "text")
    taken = mix_documents(documents.select(own.alias("doc_id"), "source", "text"), **options).groupBy("doc_id", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("row"), own.alias("doc_id"), word_count("text").alias("size"))
    return rows.join(taken, ["doc_id", "size"]).select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
