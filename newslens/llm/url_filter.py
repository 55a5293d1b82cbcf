"""URL verdicts from rule lists held in cascades of Bloom filters.

A URL can only match a rule through one of a few keys: a domain suffix of its
host together with a prefix of its path. All such keys of the corpus are the
universe. The first filter encodes the listed keys; the next one encodes the
other keys of the universe that pass the first by mistake; the next the listed
keys that pass the second, and so on until no mistake is left. For any key of the
universe the first filter that rejects it tells whether it is listed, exactly.
The filters are array constants in the query, so URLs are judged in a projection
without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.session import reliable_checkpoint

#: A filter above this size isn't sent to the executors; split the list instead.
MAX_FILTER_BYTES = 64 << 20


def host_of(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, ASCII lower case; empty without one."""
    host = F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.col(url).cast("string"), r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """All rule keys that fit a URL: each domain suffix of its host with each path prefix of a length in use."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length(path))
    prefixes = F.transform(lengths, lambda n: path.substr(F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def _positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(bits)) for i in range(hashes)]


def _filter(keys: DataFrame, count: int, rate: float, seed: int) -> Callable[[Column], Column]:
    """A Bloom filter of ``keys`` as a test on a key column."""
    bits = max(64, math.ceil(count * math.log(1 / rate) / math.log(2) ** 2 / 64) * 64)
    if bits // 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {count} keys needs {bits // 8} bytes; split the list")
    hashes = max(1, round(bits / count * math.log(2)))
    set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), bits, hashes, seed))).alias("bit"))
    value = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit").bitwiseAND(63).cast("int"))
    words = dict(set_bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.bit_or(value)).collect())
    # Parsed from one string, the array is a single constant of the plan.
    held = F.split(F.lit(",".join(str(words.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")

    def passes(key: Column) -> Column:
        tests = [F.getbit(F.get(held, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1 for p in _positions(key, bits, hashes, seed)]
        out = tests[0]
        for t in tests[1:]:
            out &= t
        return out

    return passes


def cascade(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """An exact test, for keys of ``universe``, of membership in ``listed``.

    Both have a column ``key``. Null keys are ignored; repeats count once.
    """
    listed = reliable_checkpoint(listed.where("key is not null").distinct())
    count = listed.count()
    if not count:
        return lambda key: F.lit(False)
    others, filters = universe.where("key is not null"), []
    inside, outside = listed, None
    rate = 0.01
    while count:
        test = _filter(inside, count, rate, len(filters) + 1)
        filters.append(test)
        if outside is None:
            outside = others.where(test(F.col("key"))).distinct().join(listed, "key", "left_anti")
        else:
            outside = outside.where(test(F.col("key")))
        # The keys that passed by mistake are what the next level encodes.
        outside = reliable_checkpoint(outside)
        inside, outside, count, rate = outside, inside, outside.count(), 0.5

    def listed_key(key: Column) -> Column:
        out = F.lit(len(filters) % 2 == 1)
        for i, test in reversed(list(enumerate(filters))):
            out = F.when(~test(key), F.lit(i % 2 == 1)).otherwise(out)
        return out

    return listed_key


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row.

    ``rules`` are (verdict, host, path) with verdict 'allow' or 'block'. A rule fits
    its host and all subdomains where the URL's path starts with the rule's path. The
    longest fitting rule decides, and of the same rule in both lists the block. URLs
    that no list holds, null ones included, get ``default`` and a null rule.
    Existing columns of the four names are replaced.
    """
    spark = pages.sparkSession
    lengths = sorted({len(path) for _, _, path in rules})
    parts = pages.withColumns({"host": host_of(url), "path": path_of(url)})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    listed = spark.createDataFrame([(verdict, host + path) for verdict, host, path in rules], "verdict string, key string")
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    universe = parts.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct()
    blocked = cascade(listed.where("verdict = 'block'"), universe)
    allowed = cascade(listed.where("verdict = 'allow'"), universe)
    judged = F.transform(keys, lambda k: F.struct(F.length(k).alias("n"), blocked(k).alias("block"), allowed(k).alias("allow"), k.alias("rule")))
    best = F.array_max(F.filter(judged, lambda r: r["block"] | r["allow"]))
    verdict = F.when(F.col("_best").isNull(), default).when(F.col("_best.block"), "block").otherwise("allow")
    return parts.withColumn("_best", best).withColumns({"rule": F.col("_best.rule"), "verdict": verdict}).drop("_best")
