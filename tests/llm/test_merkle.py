"""Merkle proofs against a tree built in plain Python, over small rows made up for these tests."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newslens.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, at int, size int, digest string, one string, place string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _rows():
    sizes = {"big": 300, "é": 17, "": 16, None: 33, "-": 2, "lone": 1, **{f"s{i}": 1 for i in range(20)}}
    rows, number = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((number * 7919 % 1000, source, None if number % 9 == 0 else f"Text {number} ñ" * (number % 3)))
            number += 1
    return [*rows, rows[5], rows[5], (None, "big", "no id"), (None, None, None)]


def _leaf(row):
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _tree(nodes, fan):
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [nodes[i : i + fan] for i in range(0, len(nodes), fan)]
        for k, place in enumerate(at):
            run, slot = runs[place // fan], place % fan
            paths[k].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
            at[k] //= fan
        nodes = [_digest(*run) for run in runs]
    return nodes[0], paths


def _plain(rows, fan):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees.append((ordered, *_tree([_leaf(r) for r in ordered], fan)))
    root, above = _tree([t[1] for t in trees], fan)
    return Counter((r[0], _leaf(r), top, root, tuple(p + more)) for (ordered, top, paths), more in zip(trees, above, strict=True) for r, p in zip(ordered, paths, strict=True))


def _proved(spark, rows, fan):
    df = spark.createDataFrame([(*r, "t", 1, 2, "d", "o", "p") for r in rows], SCHEMA).repartition(3)
    leaves = df.withColumn("leaf", merkle.leaf([F.col(c) for c in ("doc_id", "source", "text")]))
    return merkle.prove(leaves, "source", ["doc_id"], fan=fan)


@pytest.mark.parametrize("fan", [2, 16])
def test_equals_a_tree_built_in_one_place(spark, fan):
    proved = _proved(spark, _rows(), fan).select("doc_id", "leaf", "subroot", "root", "steps")
    assert Counter((*r[:4], tuple(map(tuple, r[4]))) for r in proved.collect()) == _plain(_rows(), fan)


def test_a_changed_row_no_longer_leads_to_the_root(spark):
    proved = _proved(spark, _rows(), 4)
    changed = merkle.leaf([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    folded = proved.select(
        (merkle.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("intact"),
        (merkle.fold(changed, F.col("steps")) == F.col("root")).alias("forged"), F.col("text").isNull().alias("same"),
    )
    assert {tuple(r) for r in folded.collect()} == {(True, False, False), (True, True, True)}


def test_one_row_and_none(spark):
    only = _proved(spark, [(1, "a", "b")], 16).first()
    assert (only.subroot, only.root, only.steps) == (only.leaf, only.leaf, [])
    assert _proved(spark, [], 16).collect() == []
