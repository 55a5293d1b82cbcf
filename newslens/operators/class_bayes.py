"""Multinomial naive Bayes over any small set of classes, fitted by counting.

The model is one row per term with a log-likelihood for each class, so texts
are scored by one join on the term. Terms that no training text has are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class ClassModel:
    terms: DataFrame  # (term, w array<double>), one weight per class
    classes: list
    priors: list[float]  # log share of the training texts


def fit(train: DataFrame, classes: Sequence, label: str = "label", terms_col: str = "terms") -> ClassModel:
    """Fit on rows (label, terms) with add-one smoothing; classes without rows are left out."""
    train = train.where(F.col(label).isin(list(classes)))
    rows = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    present = [c for c in classes if rows.get(c)]
    counts = train.select(label, F.explode(terms_col).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(label) == c).alias(f"n{i}") for i, c in enumerate(present)]
    )
    sums = counts.agg(F.count(F.lit(1)).alias("v"), *[F.sum(f"n{i}").alias(f"t{i}") for i in range(len(present))]).first()
    weights = [F.log((F.col(f"n{i}") + 1) / F.lit(float((sums[f"t{i}"] or 0) + max(sums["v"], 1)))) for i in range(len(present))]
    n = sum(rows.values())
    return ClassModel(
        counts.select("term", F.array(*weights).cast("array<double>").alias("w")), present, [math.log(rows[c] / n) for c in present]
    )


def probabilities(docs: DataFrame, model: ClassModel, key: str, terms_col: str = "terms") -> DataFrame:
    """(key, p array<double>): each class's probability, in the order of ``model.classes``.

    A text without known terms gets the classes' shares; a model without classes gives empty arrays.
    """
    k = len(model.classes)
    found = docs.select(key, F.explode(terms_col).alias("term")).join(model.terms, "term").groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(F.col("w")[i]).alias(f"_s{i}") for i in range(k)]
    )
    # Rounded so that the order of summation can't decide between equal classes.
    odds = F.array(*[F.round(F.lit(p) + F.coalesce(f"_s{i}", F.lit(0.0)), 9) for i, p in enumerate(model.priors)]).cast("array<double>")
    scored = docs.select(key).join(found, key, "left").select(key, odds.alias("_l"))
    raised = scored.select(key, F.transform("_l", lambda x: F.exp(x - F.array_max("_l"))).alias("_e"))
    total = F.aggregate("_e", F.lit(0.0), lambda acc, x: acc + x)
    return raised.select(key, F.transform("_e", lambda x: x / total).alias("p"))


def best(p: Column, classes: Sequence) -> Column:
    """The most probable class, ties to the earlier one; null without classes."""
    if not classes:
        return F.lit(None)
    return F.element_at(F.array(*[F.lit(c) for c in classes]), F.array_position(p, F.array_max(p)).cast("int"))
