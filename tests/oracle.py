"""Compare a Spark query's rows with the rows of its DuckDB SQL in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "news_articles", "article_comments", "encyclopedia_pages", "pageview_log", "reader_questions",
    "news_outlets", "word_vectors", "word_tags", "entity_gazetteer", "time_slices", "rated_reviews", "translation_pairs",
)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, 6):.6f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _same(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, folder: str) -> str | None:
    """None when the rows agree as multisets (floats to a relative 1e-6), else a message."""
    s_cols = spark_df.columns
    s_rows = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    d_cols, d_raw = duck_rows(sql, folder)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    d_rows = sorted((tuple(_norm(v) for v in r) for r in d_raw), key=_sort_key)
    if len(s_rows) != len(d_rows):
        return f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        if not _same(a, b):
            return f"row {i} differs: spark {a} vs sql {b}"
    return None
