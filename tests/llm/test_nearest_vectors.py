"""Exact vector search against scoring every pair, over small vectors made up for these tests."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm.nearest_vectors import top_inner_products

SCHEMA = "vec_id long, embedding array<double>, cell string, v string, block string, id string"


def _rows(clustered):
    rng = random.Random(8)
    centres = [[rng.uniform(-9, 9) for _ in range(6)] for _ in range(7)]
    spread = 0.2 if clustered else 9
    rows = [(i, [x + rng.gauss(0, spread) for x in centres[i % 7]]) for i in range(400)]
    # A vector that a third of the rows share, so ties abound.
    rows += [(1000 + i, [1.0, 2.0, 3.0, -4.0, 0.5, 0.0]) for i in range(200)]
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan, 1.0]), (2030, [math.inf]), (None, [9.0] * 6)]
    # Shorter and empty vectors, an id with two vectors, and a row that is there twice.
    rows += [(2040, [5.0, -2.0]), (2050, []), (10, [3.0] * 6), rows[20], rows[20]]
    return rows


def _plain(rows, k, step):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    best = defaultdict(dict)
    for q, a in whole:
        if q % step == 0:
            for i, b in whole:
                if i != q:
                    best[q][i] = max(best[q].get(i, -(10**30)), sum(x * y for x, y in zip(a, b, strict=False)))
    return sorted((q, n, i, s) for q, scores in best.items() for n, (i, s) in enumerate(sorted(scores.items(), key=lambda t: (-t[1], t[0]))[:k], 1))


@pytest.mark.parametrize("clustered", [True, False])
@pytest.mark.parametrize("limits", [{}, {"sample": 5, "pivots": 3, "block_values": 200}, {"sample": 200, "pivots": 30}])
def test_equals_scoring_every_pair(spark, clustered, limits):
    rows = _rows(clustered)
    df = spark.createDataFrame([(*r, "c", "v", "b", "i") for r in rows], SCHEMA).repartition(3)
    found = top_inner_products(df, F.col("vec_id") % 10 == 0, k=7, **limits)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 7, 10)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(0, [1.0], *"cvbi"), (1, [2.0], *"cvbi")], SCHEMA)
    assert [tuple(r) for r in top_inner_products(few, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_inner_products(few.limit(1), F.lit(True)).collect() == []
    assert top_inner_products(few, F.lit(False)).collect() == []
    assert top_inner_products(few.limit(0), F.lit(True)).collect() == []


def test_products_beyond_the_exact_range_of_floats(spark):
    rows = [(0, [2.0**20 + 1.0] * 3, *"cvbi"), (1, [2.0**20 + 3.0] * 3, *"cvbi"), (2, [2.0**20 + 2.0] * 3, *"cvbi")]
    found = top_inner_products(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    unit = 1024 * 1024 * (2**20 + 1) * 3
    assert [(r.vec_id, r.score) for r in found.orderBy("rank").collect()] == [(1, unit * (2**20 + 3)), (2, unit * (2**20 + 2))]
