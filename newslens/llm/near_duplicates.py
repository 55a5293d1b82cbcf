"""Near-duplicate texts by bottom-k sketches and exact Jaccard similarity.

A text is the set of its word shingles, hashed by one function. Its sketch is the
``SKETCH`` least hashes. Two sets that are alike to the degree asked for share most
of their sketches, so inverted lists of some sketch values bring them together:
with n values in common, two sketches also share one of the first
``SKETCH - n + 1`` values in any common order. The order puts widespread values
last, so texts that merely share a boilerplate passage don't meet.

All lists in which the same text comes first form one ball. Balls are compared in
blocks of bounded size: first the sketches, which drop texts without a likely
partner, then the whole sets of the rest. Only enough links to connect a block's
groups leave it. Equal sets count as one throughout.

How many values two sketches must share follows from the similarity asked for: two
sets just at the threshold share fewer in less than one of ten million cases (``MISSED``).
Larger similarity makes it rarer still. Sets that fit into a sketch are never missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.llm.components import connected_components
from newslens.llm.identity import row_id
from newslens.session import reliable_checkpoint, ship_package

SKETCH = 32
#: How often two sets just at the threshold may be missed.
MISSED = 1e-7
#: A sketch value in more different texts than this counts as widespread.
WIDESPREAD = 50
#: Texts in a block; two blocks at a time are compared.
BLOCK = 400


def _shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles; of a shorter text, its whole word sequence."""
    s = scan.Scan(texts, lower=True)
    words = s.word_hashes()
    start, hashes = s.window_hashes(words, width)
    bounds = np.searchsorted(start, s.first)
    out = []
    for i, n in enumerate(s.n_words.tolist()):
        if n >= width:
            out.append(np.unique(hashes[bounds[i] : bounds[i + 1]]).view(np.int64))
        else:
            own = words[s.first[i] : s.first[i + 1]]
            out.append(np.array([hash(tuple(own.tolist()))] if n else [], dtype=np.int64))
    return out


def _set_key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    if not len(shingles):
        return 0
    return int(scan.mix(np.array([scan.mix(shingles.view(np.uint64)).sum()], dtype=np.uint64)).view(np.int64)[0])


def _needed(percent: int) -> int:
    """The number of sketch values that sets with a similarity of ``percent`` have in common, but for ``MISSED`` cases.

    Each of the least values of both sets together is common with that probability.
    """
    p, fewer = percent / 100, 0.0
    for n in range(SKETCH):
        fewer += comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
        if fewer > MISSED:
            return n
    return SKETCH


def _sketch(shingles: np.ndarray) -> np.ndarray:
    return np.sort(shingles.view(np.uint64))[:SKETCH].view(np.int64)


def _similar(sets: list[np.ndarray], likely: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a < b) of the sets for which ``likely`` (common values, sizes) holds."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        _, value = np.unique(np.concatenate(sets), return_inverse=True)
        owner = np.repeat(np.arange(n), sizes)
        # Values that only one set has can't be common.
        shared = np.bincount(value) > 1
        number = np.cumsum(shared) - 1
        owner, value = owner[shared[value]], number[value[shared[value]]]
        common = np.zeros((n, n), dtype=np.float32)
        order = np.argsort(value, kind="stable")
        owner, value = owner[order], value[order]
        for at in range(0, int(shared.sum()), 8192):
            a, b = np.searchsorted(value, [at, at + 8192])
            has = np.zeros((n, min(8192, int(shared.sum()) - at)), dtype=np.float32)
            has[owner[a:b], value[a:b] - at] = 1
            common += has @ has.T
    a, b = np.nonzero(np.triu(likely(common, sizes), 1))
    return a, b


def _likely_partners(sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """Which texts have a partner whose similarity, estimated from both sketches, may reach the threshold."""
    ordered = [s.view(np.uint64) for s in sketches]
    top = np.array([s[-1] if len(s) == SKETCH else np.uint64(2**64 - 1) for s in ordered])
    least = _needed(percent) - 1
    # Below the lower of two sketches' ends, both hold all there is.
    below = np.array([np.searchsorted(s, top, side="right") for s in ordered])

    def estimate(common: np.ndarray, _: np.ndarray) -> np.ndarray:
        union = np.minimum(below, SKETCH) + np.minimum(below.T, SKETCH) - common
        return SKETCH * common > least * union

    a, b = _similar(sketches, estimate)
    flags = np.zeros(len(sketches), dtype=bool)
    flags[a] = flags[b] = True
    return flags


def _blocks(df: DataFrame, value: str, percent: int) -> DataFrame:
    """Compare the sets of each block pair.

    Of the column ``sketch``, the rows that have a likely partner; of whole sets, links
    (``a``, ``b``) that connect all with a similarity of at least ``percent``.
    """
    ship_package(df.sparkSession)
    keys = ["ball", "i", "j"]
    sketched = value == "sketch"
    schema = "ball long, i int, j int, node long" if sketched else "a long, b long"

    def compare(rows: pa.Table) -> pa.RecordBatch:
        # A text of block i = j comes once for each; a set is compared once.
        nodes, first = np.unique(rows.column("node").to_numpy(), return_index=True)
        sets = [np.asarray(x, dtype=np.int64) for x in rows.column(value).take(pa.array(first)).to_numpy()]
        if sketched:
            kept = np.flatnonzero(_likely_partners(sets, percent)) if len(sets) > 1 else []
            return rows.select([*keys, "node"]).take(pa.array(first[kept], pa.int64()))
        a, b = _similar(sets, lambda common, n: 100 * common >= percent * (n[:, None] + n - common)) if len(sets) > 1 else ([], [])
        a, b = _forest(len(sets), a, b)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, keys):
            yield from compare(group).to_batches()

    ordered = df.select(*keys, "node", value).repartition(*keys).sortWithinPartitions(*keys)
    return ordered.mapInArrow(run, schema)


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by it."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.zeros(len(table), dtype=bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        cuts = [0, *np.flatnonzero(new).tolist(), len(table)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(c[a] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = key
    if held:
        yield pa.concat_tables(held)


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Enough of the links to keep the same groups connected."""
    parent, kept = list(range(n)), ([], [])

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(np.asarray(a).tolist(), np.asarray(b).tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[q] = p
            kept[0].append(x)
            kept[1].append(y)
    return kept


def _postings(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``value`` of the sketch values that stand in the inverted lists."""
    values = sets.select("node", F.explode("sketch").alias("value"))
    common = values.groupBy("value").count().where(F.col("count") > WIDESPREAD).select("value", F.lit(True).alias("common"))
    marked = values.join(common, "value", "left").select("node", F.struct(F.coalesce("common", F.lit(False)).alias("common"), "value").alias("v"))
    size = F.size("all")
    # In whole numbers: a set that fits into its sketch shares at least this part of it, rounded up.
    needed = F.least(F.lit(_needed(percent)), F.floor((size * percent + 99) / 100)).cast("int")
    ordered = marked.groupBy("node").agg(F.sort_array(F.collect_list("v")).alias("all"))
    return ordered.select("node", F.explode(F.slice("all", F.lit(1), size - needed + 1)).alias("v")).select("node", "v.value")


def _balls(postings: DataFrame) -> DataFrame:
    """``ball``, ``i``, ``j`` and ``node``: in which block pairs of which balls a set is compared."""
    place = F.struct(F.xxhash64("node").alias("h"), F.col("node"))
    first = postings.groupBy("value").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    members = reliable_checkpoint(postings.join(first, "value").select(F.col("first.node").alias("ball"), "node").distinct())
    sizes = members.groupBy("ball").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    mine = F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int")
    pairs = members.join(sizes, "ball").select("ball", "node", mine.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return pairs.select("ball", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "node")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked when their shingle sets have a Jaccard similarity of at least
    ``percent`` (80 or more); ``component_id`` is the least id that links lead to, and
    the document of that id is kept. Null, empty and wordless texts are linked with
    nothing. Rows sharing an id keep or lose it together; null ids don't count as least.
    """
    rows = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def sketches(texts: pa.Array) -> list:
        sets = _shingles(texts, width)
        return [[len(s) for s in sets], [_set_key(s) for s in sets], scan.lists([_sketch(s) for s in sets], pa.int64())]

    def whole_sets(texts: pa.Array) -> list:
        sets = _shingles(texts, width)
        return [[_set_key(s) for s in sets], scan.lists(sets, pa.int64())]

    scanned = reliable_checkpoint(scan.map_texts(rows, "text", ["doc_id"], "n_shingles long, node long, sketch array<long>", sketches))
    sets = scanned.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    sets = reliable_checkpoint(sets)
    compared = _blocks(_balls(_postings(sets, percent)).join(sets.select("node", "sketch"), "node"), "sketch", percent)
    compared = reliable_checkpoint(compared)
    wanted = compared.select("node").distinct().join(sets.select("node", "doc_id"), "node")
    wanted_rows = rows.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi")
    whole = scan.map_texts(wanted_rows, "text", [], "node long, shingles array<long>", whole_sets)
    links = _blocks(compared.join(whole.dropDuplicates(["node"]), "node"), "shingles", percent)
    roots = connected_components(links)
    groups_of = sets.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root"))
    least = groups_of.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = groups_of.join(least, "root").select("node", "component_id")
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        scanned.join(component, "node", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near duplicates: of each group the one with the least id stays.

    A document without an id stays only where no other of its group has one, and then
    once. Null, empty and wordless texts all stay.
    """
    rows = documents.withColumn("_own", row_id(doc_id, text))
    found = near_duplicate_groups(rows, doc_id="_own", text=text, **options)
    gone = reliable_checkpoint(found.where("not kept").select(F.col("doc_id").alias("_own")).distinct())
    # Equal texts without an id can't be told apart, so one of them is taken first.
    nameless = F.col(doc_id).isNull() & F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    single = rows.where(~nameless).unionByName(rows.where(nameless).dropDuplicates(["_own"]))
    return single.join(gone, "_own", "left_anti").select(*documents.columns)
