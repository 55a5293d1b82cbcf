"""Settled TextRank scores against the linear system solved directly, over small graphs made up for these tests."""

import random
from collections import Counter

import numpy as np

from newslens.operators.period_graph import merged_graphs, settled_textrank


def _candidates(rng):
    """Articles of three periods of very different size, with words that stand alone in their sentences."""
    rows, periods = [], []
    for article in range(90):
        period = 0 if article < 2 else 1 if article < 12 else 2
        periods.append((article, period))
        words = [f"w{int(rng.paretovariate(0.7)) % 300}" for _ in range(60)]
        rows += [(article, i // 6, i % 6, w) for i, w in enumerate(words)]
        rows.append((article, 99, 0, f"alone{period}"))
    return rows, periods


def _exact(rows, periods, window, d):
    """Scores by period and word from each graph's whole matrix."""
    periods, weights, words = dict(periods), {}, {}
    sentences = {}
    for article, sentence, pos, word in rows:
        sentences.setdefault((article, sentence), {})[pos] = word
        words.setdefault(periods[article], {}).setdefault(word, set()).add(article)
    pairs = {(a, s[i], s[j]) for (a, _), s in sentences.items() for i in s for j in s if 0 < j - i < window}
    for article, u, v in pairs:
        count = weights.setdefault(periods[article], Counter())
        count[u, v] += 1
        if u != v:
            count[v, u] += 1
    out = {}
    for period, articles in words.items():
        names = sorted(articles)
        m = np.array([[weights[period][u, v] for v in names] for u in names], float)
        m /= np.maximum(m.sum(axis=0), 1)
        scores = np.linalg.solve(np.eye(len(names)) - d * m, np.full(len(names), 1 - d))
        out |= {(period, w): (len(articles[w]), s) for w, s in zip(names, scores, strict=True)}
    return out


def test_every_score_is_within_a_thousandth_of_the_exact_one(spark):
    rows, periods = _candidates(random.Random(4))
    candidates = spark.createDataFrame(rows, "article_id long, sent_id int, pos int, token string")
    articles = spark.createDataFrame(periods, "article_id long, period int")
    edges, nodes = merged_graphs(candidates, articles, ["period"])
    found = {(r.period, r.word): (r.articles, r.score) for r in settled_textrank(edges, nodes, ["period"]).collect()}
    exact = _exact(rows, periods, 4, 0.85)
    assert found.keys() == exact.keys()
    assert all(found[k][0] == n and abs(found[k][1] - s) <= 0.001 * s for k, (n, s) in exact.items())
    assert all(abs(found[p, f"alone{p}"][1] - 0.15) < 1e-12 for p in range(3))


def test_no_candidates_give_no_scores(spark):
    candidates = spark.createDataFrame([], "article_id long, sent_id int, pos int, token string")
    articles = spark.createDataFrame([(1, 1)], "article_id long, period int")
    assert settled_textrank(*merged_graphs(candidates, articles, ["period"]), ["period"]).collect() == []


def test_graphs_are_added_up_once(spark):
    rows, periods = _candidates(random.Random(6))
    candidates = spark.createDataFrame(rows, "article_id long, sent_id int, pos int, token string")
    edges, _ = merged_graphs(candidates, spark.createDataFrame(periods, "article_id long, period int"), ["period"])
    assert "Aggregate" not in edges._jdf.queryExecution().optimizedPlan().toString()
    weights = {(r.period, r.src, r.dst): r.weight for r in edges.collect()}
    assert len(weights) == edges.count() and all(weights[p, v, u] == n for (p, u, v), n in weights.items())
