"""Exact top-k search by inner product, as a join of Voronoi cells.

A bounded sample of the vectors serves as pivots. Every vector falls into the cell
of its nearest pivot, and a cell is summed up by its radius. For a query q and a
cell with pivot p and radius r, no vector of the cell scores above q.p + |q| r; and
q's k-th best score among the sampled vectors is one that the answer reaches in any
case. A query is therefore copied only to the cells that can still beat it, where it
is solved locally. Large cells are split into blocks, so no task holds a whole cell.

Components are turned into integers first, so scores are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.session import scratch_path, ship_package

#: Vectors sampled to bound every query's k-th best score; the first of them are the pivots.
SAMPLE, PIVOTS = 2048, 128
#: Vector components in a block, and scores computed at once.
BLOCK_VALUES, SCORES = 8_000_000, 2_000_000
EXACT_FLOAT = float(1 << 53)


def _matrix(lists: pa.Array) -> np.ndarray:
    """One row per list; shorter lists end in zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), int(sizes.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` and ``b`` over the components that both have, as exact integers."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    if largest < EXACT_FLOAT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def _norms(a: np.ndarray) -> np.ndarray:
    return np.sqrt((a.astype(float) ** 2).sum(axis=1))


def _nearest(rows: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each row, and the distance to it."""
    width = max(rows.shape[1], pivots.shape[1])
    rows, pivots = (np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(float) for m in (rows, pivots))
    cell = ((pivots**2).sum(axis=1) - 2 * (rows @ pivots.T)).argmin(axis=1)
    return cell, np.sqrt(((rows - pivots[cell]) ** 2).sum(axis=1))


def _best(scores: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of each row's ``k`` highest scores from ``least`` up; ties go to earlier columns."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, scores.shape[1] - k, axis=1)[:, -k])
    row, column = np.nonzero(scores >= least[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[first], column[first]


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
    scale: int = 1024, sample: int = SAMPLE, pivots: int = PIVOTS, block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's ``k`` best other vectors.

    Components x count as floor(``scale`` * x). Ties go to the smaller id. Rows without
    an id, and vectors that are null or hold a null or a non-finite component, take no
    part. Of vectors of unlike length, the common components count. An id found in
    several rows appears once in a result, with its best score; a query asks with all
    its vectors. Without queries or other vectors the result is empty.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    components = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(components, lambda x: F.floor(x * scale)).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    chosen = rows.select("id", "v").orderBy(F.xxhash64("id"), "id", "v").limit(sample).toArrow()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not chosen.num_rows:
        return empty
    known_ids = chosen.column("id").to_numpy()
    known = _matrix(chosen.column("v").combine_chunks())
    centres = known[:pivots]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell, distance = _nearest(_matrix(batch.column("v")), centres)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(distance)], names=[*batch.schema.names, "cell", "distance"])

    path = scratch_path(spark, "cells")
    rows.mapInArrow(deal, "id long, v array<long>, asks boolean, cell long, distance double").write.parquet(path)
    dealt = spark.read.parquet(path)
    # One row per pivot.
    cells = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("v")).alias("size"), F.max("distance").alias("radius")).toPandas()
    even = 2 * cells.n.sum() / len(cells)
    blocks = np.ceil(np.maximum(cells["size"] / block_values, cells.n / even)).clip(1).astype(int).to_numpy()
    radius, cell_ids = cells.radius.to_numpy() * (1 + 1e-9), cells.cell.to_numpy()
    begins = np.concatenate([[0], np.cumsum(blocks)])
    numbers = F.create_map(*[F.lit(int(x)) for row in zip(cell_ids, begins, strict=False) for x in row])
    splits = F.create_map(*[F.lit(int(x)) for row in zip(cell_ids, blocks, strict=True) for x in row])
    data = dealt.select((numbers[F.col("cell")] + F.pmod(F.xxhash64("id"), splits[F.col("cell")])).cast("long").alias("block"), F.lit(None).cast("long").alias("least"), "id", "v")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every block that may hold one of its best."""
        names, first = np.unique(known_ids, return_index=True)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                asked = _matrix(batch.column("v"))
                scores = _products(asked, known[first]).astype(float)
                scores[batch.column("id").to_numpy()[:, None] == names] = -np.inf
                least = np.partition(scores, -k, axis=1)[:, -k] if len(names) >= k else np.full(len(asked), -np.inf)
                bound = _products(asked, centres[cell_ids]) + _norms(asked)[:, None] * radius
                query, cell = np.nonzero(bound * (1 + np.sign(bound) * 1e-9) + 1 >= least[:, None])
                n = blocks[cell]
                block = np.repeat(begins[cell] - np.cumsum(n) + n, n) + np.arange(n.sum())
                query = np.repeat(query, n)
                floor = np.maximum(least, -(2.0**62)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block), pa.array(floor[query]), batch.column("id").take(pa.array(query)), batch.column("v").take(pa.array(query))],
                    names=["block", "least", "id", "v"],
                )

    queries = dealt.where("asks").select("id", "v").mapInArrow(spread, "block long, least long, id long, v array<long>")
    # Within a block the vectors come first and are held; the queries stream past them.
    met = data.unionByName(queries).repartition("block").sortWithinPartitions("block", F.col("least").isNotNull(), "id")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, held = None, [], None
        for batch in batches:
            block = batch.column("block").to_numpy()
            asks = np.asarray(batch.column("least").is_valid())
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(block)], strict=True):
                if a == b:
                    continue
                ids, part = batch.column("id").to_numpy()[a:b], batch.column("v").slice(a, b - a)
                if block[a] != current:
                    current, parts, held = block[a], [], None
                if not asks[a]:
                    parts.append((ids, part))
                    continue
                if held is None:
                    held = np.concatenate([i for i, _ in parts] or [ids[:0]]), _matrix(pa.concat_arrays([v for _, v in parts] or [part[:0]]))
                    parts = []
                yield from _solve(ids, _matrix(part), batch.column("least").to_numpy(zero_copy_only=False)[a:b].astype(np.int64), *held, k)

    found = met.mapInArrow(solve, "query_id long, vec_id long, score long")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _solve(
    queries: np.ndarray, asked: np.ndarray, least: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
) -> Iterator[pa.RecordBatch]:
    """The best of a block, whose ``ids`` ascend, for some queries."""
    if not len(ids):
        return
    names, first = np.unique(ids, return_index=True)
    step = max(1, SCORES // len(ids))
    for at in range(0, len(queries), step):
        mine = queries[at : at + step]
        scores = _products(asked[at : at + step], vectors)
        if len(names) < len(ids):
            scores = np.maximum.reduceat(scores, first, axis=1)
        scores[mine[:, None] == names] = np.iinfo(np.int64).min
        row, column = _best(scores, least[at : at + step], k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(mine[row]), pa.array(names[column]), pa.array(scores[row, column])], names=["query_id", "vec_id", "score"]
        )
