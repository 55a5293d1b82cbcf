"""TextRank over one word graph per group of articles, solved until the scores settle.

The graphs of all groups are solved together. With G the damped link weights, the
scores x solve x = (1 - d) + G x. Graphs differ in size a thousandfold and settle at
different times, so each has its own stopping rule: as G has no negative weight, a
residual below e (1 - d) at every word means that every score lies within the share e
of the exact one. Settled graphs leave the loop.

Link weights are symmetric, so the eigenvalues of G are real and lie between -d and d.
Chebyshev steps use that and need about a third of the rounds of plain ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.operators.keywords import cooccurrence_pairs, word_graph, written_candidates
from newslens.session import written

#: Rounds between two looks at which graphs have settled.
ROUNDS = 5


def merged_graphs(candidates: DataFrame, articles: DataFrame, by: Sequence[str], window: int = 4) -> tuple[DataFrame, DataFrame]:
    """(edges, nodes) of one graph per group: the articles' own graphs added up.

    ``articles`` names the group of each article. Edges are (*by, src, dst, weight) and
    nodes (*by, word, articles); words without a neighbour are nodes too.
    """
    candidates = written_candidates(candidates)
    groups = articles.select("article_id", *by).distinct()
    words = candidates.select("article_id", F.col("token").alias("word")).distinct().join(groups, "article_id")
    nodes = words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("articles"))
    # Both ways of a link weigh the same: one is added up and stored, and the other follows from it.
    own = word_graph(cooccurrence_pairs(candidates, window)).where(F.col("src") <= F.col("dst")).select("article_id", "src", "dst", "weight")
    links = written(own.join(groups, "article_id").groupBy(*by, "src", "dst").agg(F.sum("weight").alias("weight")))
    back = links.where(F.col("src") != F.col("dst")).select(*by, F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")
    return links.unionByName(back), nodes


def settled_textrank(edges: DataFrame, nodes: DataFrame, by: Sequence[str], d: float = 0.85, within: float = 5e-4) -> DataFrame:
    """``nodes`` with ``score``, each within the share ``within`` of the exact solution of its graph.

    score(u) = (1 - d) + d * sum over v of weight(u, v) / (total weight into v) * score(v).
    Weights must be symmetric. A word in no edge scores 1 - d.
    """
    into = edges.groupBy(*by, "dst").agg(F.sum("weight").alias("total"))
    links = edges.join(into, [*by, "dst"]).select(*by, "src", F.col("dst").alias("word"), (d * F.col("weight") / F.col("total")).alias("share"))
    links = written(links)
    state = into.select(*by, F.col("dst").alias("word"), F.lit(1.0).alias("score"), F.lit(0.0).alias("earlier"))
    settled, pace, step = [], 1.0, 0
    while True:
        for _ in range(ROUNDS):
            flow = links.join(state.select(*by, "word", "score"), [*by, "word"]).groupBy(*by, F.col("src").alias("word"))
            flow = flow.agg((F.sum(F.col("share") * F.col("score")) + (1 - d)).alias("next"))
            met = written(state.join(flow, [*by, "word"]))
            onward = pace * (F.col("next") - F.col("earlier")) + F.col("earlier")
            state = met.select(*by, "word", onward.alias("score"), F.col("score").alias("earlier"))
            step += 1
            pace = 2 / (2 - d * d) if step == 1 else 1 / (1 - d * d * pace / 4)
        # One row per graph.
        worst = met.groupBy(*by).agg(F.max(F.abs(F.col("next") - F.col("score"))).alias("worst"))
        moving = written(worst.where(F.col("worst") > within * (1 - d)).select(*by))
        settled.append(met.join(moving, list(by), "left_anti").select(*by, "word", "score"))
        if moving.isEmpty():
            break
        state = state.join(moving, list(by), "left_semi")
    scores = reduce(DataFrame.unionByName, settled)
    return nodes.join(scores, [*by, "word"], "left").na.fill(1 - d, ["score"])
