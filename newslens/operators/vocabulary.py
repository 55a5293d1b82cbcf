"""How much vocabulary groups of documents share.

Every term gathers the groups that use it, at most one entry per group, and
emits their pairs. A frequent term therefore costs no more than a rare one.
The number of groups (news outlets) must be small: pairs grow with its square.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint


def _pairs(items: Column, pair) -> Column:
    """``pair(x, y)`` for every two entries of an array, the earlier one first."""
    return F.flatten(
        F.transform(items, lambda x, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda y: pair(x, y)))
    )


def vocabulary_overlap(docs: DataFrame, group: str = "outlet", tokens_col: str = "tokens") -> DataFrame:
    """(outlet_a, outlet_b, shared, term_overlap, usage_overlap) for every two groups with a term.

    ``term_overlap`` is the share of their distinct terms that both use; ``usage_overlap``
    sums, over the shared terms, the smaller of the two shares of all occurrences.
    """
    counts = reliable_checkpoint(
        docs.select(F.col(group).alias("g"), F.explode(tokens_col).alias("term")).groupBy("g", "term").agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("g").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("terms"))
    users = (
        counts.join(totals, "g")
        .groupBy("term")
        .agg(F.sort_array(F.collect_list(F.struct("g", (F.col("n") / F.col("total")).alias("use")))).alias("u"))
    )
    common = (
        users.select(F.inline(_pairs(F.col("u"), lambda x, y: F.struct(
            x["g"].alias("outlet_a"), y["g"].alias("outlet_b"), F.least(x["use"], y["use"]).alias("use")))))
        .groupBy("outlet_a", "outlet_b")
        .agg(F.count(F.lit(1)).alias("shared"), F.sum("use").alias("usage"))
    )
    groups = totals.agg(F.sort_array(F.collect_list(F.struct("g", "terms"))).alias("u"))
    every = groups.select(F.inline(_pairs(F.col("u"), lambda x, y: F.struct(
        x["g"].alias("outlet_a"), y["g"].alias("outlet_b"), (x["terms"] + y["terms"]).alias("both")))))
    shared = F.coalesce("shared", F.lit(0))
    return every.join(common, ["outlet_a", "outlet_b"], "left").select(
        "outlet_a",
        "outlet_b",
        shared.alias("shared"),
        (shared / (F.col("both") - shared)).alias("term_overlap"),
        F.least(F.coalesce("usage", F.lit(0.0)), F.lit(1.0)).alias("usage_overlap"),
    )
