"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Every row is hashed to a leaf. Within a group (a source), leaves stand in order, and
every ``fan`` neighbours are hashed to a parent until one node is left, the group's
subroot. The subroots are hashed to the root in the same way. Whoever holds the root
can check any row with the row and its siblings on the way up alone.

A tree is built level by level with joins. The first node of each run of siblings
computes their positions, which are looked up by equality, and emits the parent. Going
down again, each parent hands its children the siblings on their way to the root. All
keys are positions, so a group of any size is spread evenly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.running import running_sum
from newslens.session import scratch_path

FAN = 16
STEPS = "array<struct<before: string, after: string>>"


def field(value: Column) -> Column:
    """A value as text that can't be mistaken for another: its UTF-8 length, a colon and itself, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(columns: Sequence[Column]) -> Column:
    """The digest of a row: lower-case hex SHA-256 over its fields in order."""
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _parents(nodes: DataFrame, fan: int) -> DataFrame:
    """The next level of every tree with several nodes, with the ``children`` of each of its nodes."""
    last = F.least(F.col("at") + fan - 1, F.col("size") - 1)
    heads = nodes.where((F.col("at") % fan == 0) & (F.col("size") > 1))
    asked = heads.select("tree", F.floor(F.col("at") / fan).alias("parent"), "size", F.explode(F.sequence("at", last)).alias("at"))
    runs = asked.join(nodes.select("tree", "at", "digest"), ["tree", "at"]).groupBy("tree", "parent").agg(
        F.first("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("children")
    )
    return runs.select(
        "tree", F.col("parent").alias("at"), F.ceil(F.col("size") / fan).alias("size"),
        F.sha2(F.array_join("children", ""), 256).alias("digest"), "children",
    )


def _grow(leaves: DataFrame, fan: int) -> list[DataFrame]:
    """All levels of the trees, from the leaves up.

    Nodes have ``tree``, ``at`` (from 0), ``size`` (nodes of the tree on this level) and ``digest``.
    """
    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(_written(_parents(levels[-1], fan), "level"))
        size = -(-size // fan)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    return reduce(DataFrame.unionByName, [level.where("size = 1").select("tree", "digest") for level in levels])


def _descend(levels: list[DataFrame], onward: DataFrame, fan: int) -> DataFrame:
    """The leaves with ``subroot``, ``root`` and ``steps``, given ``root`` and ``steps`` from each tree's last node on."""
    slot = (F.col("at") % fan).cast("int")
    step = F.struct(
        F.array_join(F.slice("_run", F.lit(1), slot), "").alias("before"),
        F.array_join(F.slice("_run", slot + 2, F.lit(fan)), "").alias("after"),
    )
    found = None
    for level in reversed(levels):
        here = level.where("size = 1").withColumn("subroot", F.col("digest")).join(onward, "tree")
        if found is not None:
            up = found.select("tree", F.col("at").alias("_parent"), "subroot", "root", F.col("steps").alias("_further"), F.col("children").alias("_run"))
            below = level.where("size > 1").withColumn("_parent", F.floor(F.col("at") / fan)).join(up, ["tree", "_parent"])
            here = here.unionByName(below.withColumn("steps", F.concat(F.array(step), "_further")).drop("_parent", "_further", "_run"))
        found = here
    return found


def prove(leaves: DataFrame, group: str, order: Sequence[str], digest: str = "leaf", fan: int = FAN) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``steps``: the siblings before and after the row's node on each level.

    Leaves of a group ascend by ``order`` and then by ``digest``, nulls first; groups
    ascend by name, the null group first. Equal rows are leaves of their own, one after
    another. A lone leaf is its group's subroot, and a lone subroot the root. Without
    leaves the result is empty.
    """
    own = leaves.columns
    row = F.struct(*own).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-")).alias("tree")
    keys = [f"order{i}" for i in range(len(order))]
    placed = leaves.select(row, tree, F.col(digest).alias("digest"), F.lit(1).alias("one"), *[F.col(c).alias(k) for c, k in zip(order, keys, strict=True)])
    placed = running_sum(placed, "one", [*map(F.col, keys), F.col("digest")], ["tree"], "place")
    sizes = placed.groupBy("tree").agg(F.count(F.lit(1)).alias("size"))
    levels = _grow(_written(placed.select("row", "tree", (F.col("place") - 1).alias("at"), "digest").join(sizes, "tree"), "leaves"), fan)

    tops = _written(_tops(levels).withColumn("one", F.lit(1)), "subroots")
    named = running_sum(tops, "one", [F.col("tree")], name="place")
    subroots = named.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("at"), F.lit(tops.count()).alias("size"), "digest", F.col("tree").alias("name"))
    upper = _grow(_written(subroots, "subroots"), fan)
    onward = _descend(upper, _tops(upper).select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps")), fan)
    onward = _written(onward.select(F.col("name").alias("tree"), "root", "steps"), "onward")
    return _descend(levels, onward, fan).select("row.*", "subroot", "root", "steps")


def fold(start: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(steps: Column) -> Column:
    """All siblings on the way up as one text, level by level and from left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")
