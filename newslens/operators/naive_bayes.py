"""Multinomial naive Bayes fitted by counting, and scoring by joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(train: DataFrame, label: str = "label", tokens_col: str = "terms") -> tuple[DataFrame, float]:
    """(terms, prior): per-term log P(t|1) - log P(t|0) with add-one smoothing over the
    training vocabulary, and the prior log odds. Labels are 0 and 1."""
    counts = train.select(label, F.explode(tokens_col).alias("term")).groupBy("term").agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("c1"),
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("c0"),
    )
    t = counts.agg(F.sum("c1").alias("t1"), F.sum("c0").alias("t0"), F.count(F.lit(1)).alias("v")).first()
    t1, t0, v = (t["t1"] or 0), (t["t0"] or 0), (t["v"] or 0)
    terms = counts.select(
        "term",
        (F.log((F.col("c1") + 1) / F.lit(float(max(t1 + v, 1)))) - F.log((F.col("c0") + 1) / F.lit(float(max(t0 + v, 1))))).alias("ratio"),
    )
    p = train.agg(F.sum(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, neg = (p["pos"] or 0), p["n"] - (p["pos"] or 0)
    if not pos or not neg:
        # One class or no rows at all: count one row more of each, so the odds stay finite.
        pos, neg = pos + 1, neg + 1
    prior = math.log(pos / (pos + neg)) - math.log(1 - pos / (pos + neg))
    return terms, prior


def score(docs: DataFrame, terms: DataFrame, prior: float, key: str, tokens_col: str = "terms") -> DataFrame:
    """(key, label, score, log_odds): terms outside the model are ignored; score is the
    probability of the chosen label."""
    hits = docs.select(key, F.explode(tokens_col).alias("term")).join(terms, "term").groupBy(key).agg(
        F.sum("ratio").alias("_s")
    )
    out = docs.select(key).join(hits, key, "left").select(key, (F.lit(prior) + F.coalesce("_s", F.lit(0.0))).alias("log_odds"))
    p1 = 1 / (1 + F.exp(-F.col("log_odds")))
    lab = (F.col("log_odds") > 0).cast("int")
    return out.select(key, lab.alias("label"), F.when(lab == 1, p1).otherwise(1 - p1).alias("score"), "log_odds")
