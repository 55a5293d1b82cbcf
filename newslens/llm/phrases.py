"""Collocations: phrases whose words occur together far more often than chance would have it.

All texts form one weighted de Bruijn graph. Its nodes are word pairs, and an edge
leads from one pair to the overlapping next one, weighted by how often the three words
stand in a row. Only these longest grams are counted over the texts; where a piece of
text ends, an edge leads nowhere. The count of a pair is the flow out of its node, ends
included, and a word's count that of all pairs it begins. Where the frequent part of the
graph doesn't branch, its edges are compacted into paths: a pair inside a path never
occurs outside the longer phrase, so only pairs at junctions remain to be judged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.llm import scan
from newslens.session import scratch_path, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PIECE_END = scan.byte_class(b".,;:!?\n\x0b\x0c\r")
IN_WORD = ~(PIECE_END | scan.byte_class(b" \t"))
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
#: Tasks over which a language's phrases are ranked before the best of each meet.
BUCKETS = 64
#: Bits of a table that tells rare phrases; with more phrases than bits fewer are told, but no count changes.
BITS = 1 << 27
#: Phrases are counted by so much of their hash, which takes less room than all of it.
COUNTED = np.uint64((1 << 40) - 1)


def _written(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _next(values: np.ndarray) -> np.ndarray:
    """The value behind each one, and zero behind the last."""
    return np.append(values[1:], values.dtype.type(0))[: len(values)]


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes % np.uint64(BITS)
    return ((bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)


class _Words:
    """The words of a slice of texts, and which of them have the next one in their piece."""

    def __init__(self, texts: pa.Array):
        self.scan = s = scan.Scan(texts, IN_WORD, lower=True)
        piece = np.cumsum(PIECE_END[s.data])[s.starts]
        self.goes_on = np.append((piece[1:] == piece[:-1]) & (s.doc[1:] == s.doc[:-1]), False)[: len(piece)]
        self.words = words = s.word_hashes()
        #: Hashes of the two and three words that begin at each word.
        self.pairs = scan.mix(words * np.uint64(3) + _next(words))
        self.triples = scan.mix(self.pairs * np.uint64(3) + _next(self.pairs))

    def frequent_pairs(self, bits: np.ndarray) -> np.ndarray:
        return self.goes_on & _marked(bits, self.pairs)

    def dictionary(self) -> tuple[np.ndarray, pa.Array]:
        """A number for each word, and the words by number, in lower case."""
        s = self.scan
        data = LOWERED[s.data[IN_WORD[s.data]]]
        ends = np.concatenate([[0], np.cumsum(s.ends - s.starts)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_string(), len(s.starts), [None, pa.py_buffer(ends), pa.py_buffer(data)]).dictionary_encode()
        return words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())


def _by_slice(documents: DataFrame, columns: list[Column], fields: str, count: Callable[..., list]) -> DataFrame:
    """Rows that ``count`` makes of each slice of texts, whose column comes first."""
    ship_package(documents.sparkSession)
    names = [f.split()[0] for f in fields.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in scan.text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays(count(*[c.slice(a, b - a) for c in batch.columns]), names=names)
            pa.default_memory_pool().release_unused()

    return documents.select(*columns).mapInArrow(run, fields)


def maybe_frequent(documents: DataFrame, text: str, least: int, hashes: Callable[[_Words], np.ndarray]) -> np.ndarray:
    """Bits set for all ``hashes`` of phrases found ``least`` times, and for few others."""

    def count(texts: pa.Array) -> list:
        found, n = np.unique(hashes(_Words(texts)) & COUNTED, return_counts=True)
        return [pa.array(found.view(np.int64)), pa.array(n)]

    counts = _by_slice(documents, [F.col(text).cast("string").alias("text")], "phrase long, n long", count)
    frequent = counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    slot = frequent.select(F.pmod("phrase", F.lit(BITS)).alias("slot"))
    bits = slot.groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, dtype=np.uint64)
    table[bits.column("at").to_numpy()] = bits.column("bits").to_numpy().view(np.uint64)
    return table


def edges(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 1) -> DataFrame:
    """``lang``, words ``x``, ``y``, ``z`` and ``n``: how often they stand in a row.

    Each occurrence of a word begins one edge. ``y`` and ``z`` are null where the piece
    ends first. All three are mostly null from where on the words up to there are found
    fewer than ``least`` times in a row: most triples of a corpus are unique, and
    needn't be told apart.
    """
    pairs = maybe_frequent(documents, text, least, lambda words: np.concatenate([words.words, words.pairs[words.goes_on]]))

    def candidates(words: _Words) -> np.ndarray:
        two = words.frequent_pairs(pairs)
        return two & _next(two)

    triples = maybe_frequent(documents, text, least, lambda words: words.triples[candidates(words)])

    def count(texts: pa.Array, langs: pa.Array) -> list:
        words = _Words(texts)
        one = _marked(pairs, words.words)
        two = one & words.frequent_pairs(pairs)
        three = two & candidates(words) & _marked(triples, words.triples)
        number, dictionary = words.dictionary()
        following = np.concatenate([number, [0, 0]])
        size = len(dictionary) + 1
        langs = langs.dictionary_encode()
        lang = langs.indices.to_numpy()[words.scan.doc].astype(np.int64)
        x_y = (lang * size + np.where(one, number + 1, 0)) * size + np.where(two, following[1:-1] + 1, 0)
        begun, which = np.unique(x_y, return_inverse=True)
        grams, n = np.unique(which * size + np.where(three, following[2:] + 1, 0), return_counts=True)
        first, z = np.divmod(grams, size)
        rest, y = np.divmod(begun[first], size)
        lang, x = np.divmod(rest, size)
        taken = [dictionary.take(pa.array(np.maximum(w - 1, 0), mask=w == 0)) for w in (x, y, z)]
        return [langs.dictionary.take(pa.array(lang)), *taken, pa.array(n)]

    columns = [F.col(text).cast("string").alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")]
    grams = _by_slice(documents, columns, "lang string, x string, y string, z string, n long", count)
    return grams.groupBy("lang", "x", "y", "z").agg(F.sum("n").alias("n"))


def flows(edges: DataFrame, least: int) -> DataFrame:
    """``lang``, ``x``, ``y`` and ``n`` of all pairs found ``least`` times, with their heaviest edges ``into`` and ``out``."""
    out = edges.where("y is not null").groupBy("lang", "x", "y").agg(F.sum("n").alias("n"), F.max(F.when(F.col("z").isNotNull(), F.col("n"))).alias("out"))
    heavy = edges.where((F.col("n") >= least) & F.col("z").isNotNull())
    into = heavy.groupBy("lang", F.col("y").alias("x"), F.col("z").alias("y")).agg(F.max("n").alias("into"))
    return out.where(F.col("n") >= least).join(into, ["lang", "x", "y"], "left").na.fill(0, ["into", "out"])


def unbranched() -> Column:
    """Whether all that enters a pair's node comes by one edge and leaves by one."""
    return (F.col("into") == F.col("n")) & (F.col("out") == F.col("n"))


def compact(heavy: DataFrame, nodes: DataFrame) -> DataFrame:
    """``lang``, ``edge`` and ``path_words``: how many words the unbranched path has on which an edge lies with others.

    An edge behind an unbranched node sees the edge before it. Every round doubles how
    far back edges see, until all see the first of their path.
    """
    inner = nodes.where(unbranched()).select("lang", "x", "y")
    edge = F.struct("x", "y", "z")
    before = heavy.select("lang", F.col("y").alias("p"), F.col("z").alias("q"), edge.alias("seen"))
    links = inner.join(heavy.select("lang", "x", "y", edge.alias("edge")), ["lang", "x", "y"]).select("lang", "edge", F.col("x").alias("p"), F.col("y").alias("q"))
    links = _written(links.join(before, ["lang", "p", "q"]).select("lang", "edge", "seen"), "links")
    while True:
        further = links.select("lang", F.col("edge").alias("seen"), F.col("seen").alias("further"))
        met = _written(links.join(further, ["lang", "seen"], "left"), "links")
        links = met.select("lang", "edge", F.coalesce("further", "seen").alias("seen"))
        if met.where("further is not null").isEmpty():
            break
    paths = links.groupBy("lang", "seen").agg((F.count(F.lit(1)) + 3).alias("path_words"))
    return links.join(paths, ["lang", "seen"]).select("lang", "edge", "path_words").unionByName(
        paths.select("lang", F.col("seen").alias("edge"), "path_words"))


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 a a / (left right)), exact."""
    return F.expr(f"(1000000 * cast({a} as decimal(16, 0)) * cast({a} as decimal(16, 0))) div (cast({left} as decimal(19, 0)) * cast({right} as decimal(19, 0)))")


def collocations(documents: DataFrame, text: str = "text", lang: str = "lang", least: int = 10, share: int = 50, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two or three words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``, ``path_words``.

    ``a`` is how often the phrase occurs (``least`` times or more), ``l`` and ``r`` are the
    counts of the two parts it is cut into where it holds together worst, and ``n`` counts
    all words. ``score`` is a million times a a / (l r). Phrases don't cross
    punctuation or line ends. A pair goes if one longer phrase makes up ``share`` percent (100 at most) of it.
    ``path_words`` is the length of the unbranched passage around the phrase: long ones are
    copied text. Ties go to the more frequent phrase, then to the first in byte order. Null
    texts are empty; rows without a language form the language ``und``.
    """
    graph = _written(edges(documents, text, lang, least), "edges")
    words = graph.groupBy("lang", F.col("x").alias("w")).agg(F.sum("n").alias("f"))
    sizes = graph.groupBy("lang").agg(F.sum("n").alias("n"))
    words = _written(words.where((F.col("f") >= least) & F.col("w").isNotNull()), "words")
    nodes = flows(graph, least)
    for word, count in (("x", "fx"), ("y", "fy")):
        nodes = nodes.join(words.select("lang", F.col("w").alias(word), F.col("f").alias(count)), ["lang", word])
    nodes = _written(nodes, "nodes")
    heavy = _written(graph.where((F.col("n") >= least) & F.col("z").isNotNull()), "heavy")

    inside = F.greatest("into", "out")
    pairs = nodes.where(~unbranched() & ~((inside >= least) & (100 * inside >= share * F.col("n")))).select(
        "lang", F.struct("x", "y", F.lit(None).cast("string").alias("z")).alias("edge"), F.concat_ws(" ", "x", "y").alias("phrase"),
        F.col("n").alias("a"), F.col("fx").alias("l"), F.col("fy").alias("r"), _score("n", "fx", "fy").alias("score"),
    )
    first = nodes.select("lang", "x", "y", F.col("n").alias("l2"), F.col("fx").alias("l1"))
    second = nodes.select("lang", F.col("x").alias("y"), F.col("y").alias("z"), F.col("n").alias("r1"), F.col("fy").alias("r2"))
    triples = heavy.join(first, ["lang", "x", "y"]).join(second, ["lang", "y", "z"]).withColumns({"s1": _score("n", "l1", "r1"), "s2": _score("n", "l2", "r2")})
    late = F.col("s2") < F.col("s1")
    triples = triples.select(
        "lang", F.struct("x", "y", "z").alias("edge"), F.concat_ws(" ", "x", "y", "z").alias("phrase"), F.col("n").alias("a"),
        F.when(late, F.col("l2")).otherwise(F.col("l1")).alias("l"), F.when(late, F.col("r2")).otherwise(F.col("r1")).alias("r"),
        F.least("s1", "s2").alias("score"),
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = pairs.unionByName(triples).withColumn("bucket", F.pmod(F.xxhash64("phrase"), F.lit(BUCKETS)))
    for keys in (["lang", "bucket"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    found = _written(ranked.join(sizes, "lang"), "ranked").join(compact(heavy, nodes), ["lang", "edge"], "left")
    length = F.coalesce("path_words", F.size(F.split("phrase", " ")).cast("long"))
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score", length.alias("path_words"))
