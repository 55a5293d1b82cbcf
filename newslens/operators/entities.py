"""Entity spans found by gazetteer matching, and counts over them.

A span is a run of tokens whose texts joined by single spaces equal a
gazetteer name. Scanning each article left to right, the longest name
starting at a position wins and scanning resumes after it. Candidate
windows are generated only at positions whose token starts some name, and
the greedy scan is a fold over the article's (bounded) candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions import tokens
from newslens.operators.text import token_rows


def gazetteer_names(gazetteer: DataFrame) -> DataFrame:
    """Distinct matchable names with their token count and first token."""
    names = gazetteer.select("name").distinct().withColumn("_toks", tokens("name"))
    return names.where(F.array_join("_toks", " ") == F.col("name")).select(
        "name", F.size("_toks").alias("n_tokens"), F.col("_toks")[0].alias("first")
    )


def entity_mentions(docs: DataFrame, gazetteer: DataFrame, key: str = "article_id", text: str = "body") -> DataFrame:
    """(key, start, end, entity, label) spans; one row per label of a name."""
    names = gazetteer_names(gazetteer)
    max_len = names.agg(F.max("n_tokens")).first()[0] or 1
    toks = token_rows(docs, key, text)
    # Each token row carries the next max_len - 1 tokens, so a window of any
    # name length can be formed without copying the whole token array.
    order = Window.partitionBy(key).orderBy("pos")
    ahead = [F.lead("token", k).over(order).alias(f"_n{k}") for k in range(1, max_len)]
    rows = toks.select(key, "pos", F.col("token").alias("first"), *ahead)
    rows = rows.join(names.select("first").distinct(), "first", "left_semi")
    windows = [F.col("first"), *[F.col(f"_n{k}") for k in range(1, max_len)]]
    spans = F.array(
        *[
            F.struct(F.lit(n).alias("n_tokens"), F.concat_ws(" ", *windows[:n]).alias("name"),
                     (F.col(f"_n{n - 1}").isNotNull() if n > 1 else F.lit(True)).alias("full"))
            for n in range(1, max_len + 1)
        ]
    )
    cand = rows.select(key, "pos", F.inline(spans)).where("full").drop("full")
    cand = cand.join(names.select("name", "n_tokens"), ["name", "n_tokens"])
    # Greedy left-to-right, longest first: sort candidates by (start, -length)
    # and keep one when it starts at or after the end of the last one kept.
    per_doc = cand.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("pos").alias("start"), (-F.col("n_tokens")).alias("neg"), "name"))).alias("_c")
    )
    init = F.struct(F.lit(-1).alias("last_end"), F.array().cast("array<struct<start:int,end:int,entity:string>>").alias("kept"))
    chosen = F.aggregate(
        "_c",
        init,
        lambda acc, x: F.when(
            x["start"] >= acc["last_end"],
            F.struct(
                (x["start"] - x["neg"]).alias("last_end"),
                F.array_append(
                    acc["kept"],
                    F.struct(
                        x["start"].cast("int").alias("start"),
                        (x["start"] - x["neg"]).cast("int").alias("end"),
                        x["name"].alias("entity"),
                    ),
                ).alias("kept"),
            ),
        ).otherwise(acc),
    )
    found = per_doc.select(key, F.inline(chosen["kept"]))
    labels = gazetteer.select(F.col("name").alias("entity"), "label").distinct()
    return found.join(labels, "entity").select(key, "start", "end", "entity", "label")


def person_names(mentions: DataFrame, lo: int = 2, hi: int = 4) -> DataFrame:
    """PER spans whose name has ``lo`` to ``hi`` space-separated parts."""
    parts = F.size(F.split("entity", " "))
    return mentions.where((F.col("label") == "PER") & parts.between(lo, hi))


def token_tags(docs: DataFrame, mentions: DataFrame, key: str = "article_id", text: str = "body") -> DataFrame:
    """B-/I- entity tag per token inside a span; a name with several labels
    takes its first label in ascending order."""
    spans = mentions.groupBy(key, "start", "end").agg(F.min("label").alias("label"))
    inside = spans.select(key, "start", "label", F.explode(F.sequence("start", F.col("end") - 1)).alias("pos"))
    tag = F.concat(F.when(F.col("pos") == F.col("start"), "B-").otherwise("I-"), F.col("label"))
    return inside.join(token_rows(docs, key, text), [key, "pos"]).select(
        key, F.col("pos").cast("int").alias("pos"), "token", tag.alias("tag")
    )
