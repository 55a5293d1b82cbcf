"""Article corpus preparation: de-duplication, parsing, filters, splits, slices."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newslens.functions import parse_published, url_category
from newslens.operators.rank import ordered_index
from newslens.session import dealt

#: Bytes of text for one task. Tokens and their pairs take up to a hundred times as much memory.
TEXT_BYTES = 4 << 20


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables where rows equal in the key are exact copies.

    Hashing only the key is cheaper than comparing whole rows, and the output
    is hash-partitioned on the key, which later per-key groupings reuse.
    """
    return df.dropDuplicates([key])


def unique_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """One row per ``key`` of the rows with a ``text``, in partitions of at most about ``TEXT_BYTES`` of text.

    Copies share every value, so the filter runs before de-duplication and reaches the Parquet scan.
    """
    filled = df.where(F.col(text).isNotNull())
    return unique_rows(dealt(filled, key, F.octet_length(text), TEXT_BYTES), key)


def outlet_slug(c: Column | str) -> Column:
    """Outlet as crawled, trimmed and lowercased."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def with_published(df: DataFrame, col: str = "published") -> DataFrame:
    return df.withColumn("published_ts", parse_published(col))


def with_category(df: DataFrame, col: str = "url") -> DataFrame:
    return df.withColumn("category", url_category(col))


def top_values(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` most frequent non-null values of ``col``, ties by value (a bounded list)."""
    rows = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(k)
        .collect()
    )
    return [r[0] for r in rows]


def chronological_split(
    df: DataFrame,
    order: Sequence[str],
    cuts: tuple[float, float] = (0.15, 0.30),
    names: tuple[str, str, str] = ("valid", "test", "train"),
) -> DataFrame:
    """Add ``split``: the first floor(cuts[0]*n) rows in ``order`` are the first
    name, rows up to floor(cuts[1]*n) the second, the rest the third.

    The last column of ``order`` is a unique key. Only the ``order`` columns are
    sorted and written out; texts meet their split in a join on the key.
    """
    n = df.count()
    # Exact cut points: floor(cut * n) with the cut read as the decimal it is written as.
    lo, hi = (int(Fraction(str(c)) * n) for c in cuts)
    ranked = ordered_index(df.select(*order), order, name="_pos")
    split = F.when(F.col("_pos") <= lo, names[0]).when(F.col("_pos") <= hi, names[1]).otherwise(names[2])
    return df.join(ranked.select(order[-1], split.alias("split")), order[-1])


def category_dataset(
    articles: DataFrame,
    categories: Sequence[str] | None = None,
    min_body: int = 5,
    top: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Dated, categorised articles split by time, and the rows set aside.

    Returns ``(kept, rejected)``. ``kept`` has every article column plus
    ``category``, ``published_ts`` and ``split``; ``rejected`` holds the rows
    failing a rule with a ``reason``.
    """
    rows = with_published(with_category(unique_rows(articles, "article_id")))
    if categories is None:
        categories = top_values(rows, "category", top)
    reason = (
        F.when(~F.coalesce(F.col("category").isin(list(categories)), F.lit(False)), "category")
        .when(~F.coalesce(F.length("body") > min_body, F.lit(False)), "short_body")
        .when(F.col("published_ts").isNull(), "bad_date")
    )
    tagged = rows.withColumn("reason", reason)
    kept = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return chronological_split(kept, ["published_ts", "article_id"]), rejected


def expand_slices(slices: DataFrame) -> DataFrame:
    """One row per (slice_id, day) covered by each slice, ends included."""
    return slices.select(
        "slice_id", F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("day")
    )


def assign_slices(df: DataFrame, slices: DataFrame, day_col: str = "day") -> DataFrame:
    """Rows of ``df`` with each ``slice_id`` whose inclusive range holds ``day_col``.

    The range condition becomes an equi-join on the day by expanding slices to
    their days, so no nested-loop join is needed whatever the slice table size.
    """
    days = expand_slices(slices).withColumnRenamed("day", day_col)
    return df.join(days, day_col)


def dated_articles(articles: DataFrame) -> DataFrame:
    """Unique articles with ``published_ts`` and its date ``day``."""
    return with_published(unique_rows(articles, "article_id")).withColumn("day", F.to_date("published_ts"))


def slice_counts(articles: DataFrame, slices: DataFrame) -> DataFrame:
    """Articles per slice, 0 for a slice with none."""
    assigned = assign_slices(dated_articles(articles).where(F.col("day").isNotNull()), slices)
    counts = assigned.groupBy("slice_id").agg(F.count_distinct("article_id").alias("articles"))
    return (
        slices.select("slice_id", "label")
        .join(counts, "slice_id", "left")
        .select("slice_id", "label", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles"))
    )


def first_rows(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``position`` (a bounded top-n)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
