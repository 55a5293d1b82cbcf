"""Text expressions built from Spark's JVM regex functions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, marks, digits or underscore, or one other
# character that is not white space.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s\p{Z}]"
# A token counts as a word when it holds a letter, mark or digit.
WORDLIKE_PATTERN = r"[\p{L}\p{M}\p{N}]"
# White space, ASCII and Unicode separators alike.
WS_CLASS = r"[\s\p{Z}]"
# Sentence ends: after a run of . ? ! followed by white space, or at a blank line.
SENTENCE_BREAK = r"(?<=[.?!])(?=[\s\p{Z}])|\n[^\S\n]*\n"
# First path segment after the scheme and host of a URL.
URL_SEGMENT = r"://[^/]*/([^/?#]*)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c: Column | str) -> Column:
    """Tokens in text order; case and punctuation kept. Null text gives null."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def sentences(c: Column | str) -> Column:
    """Trimmed, non-empty sentences in order."""
    parts = F.split(_col(c), SENTENCE_BREAK)
    return F.filter(F.transform(parts, strip_ws), lambda s: s != F.lit(""))


def normalize(token_array: Column) -> Column:
    """Keep word tokens and lowercase them (full Unicode case mapping)."""
    kept = F.filter(token_array, lambda t: t.rlike(WORDLIKE_PATTERN))
    return F.transform(kept, lambda t: F.lower(t))


def terms(c: Column | str) -> Column:
    """Lowercased word tokens of a text: the unit of counting and matching."""
    return normalize(tokens(c))


def join_tokens(token_array: Column) -> Column:
    """Tokens joined by single spaces; null pads are skipped."""
    return F.array_join(token_array, " ")


def url_category(url: Column | str) -> Column:
    """Whole first path segment of a URL, case and accents kept; null if empty."""
    seg = F.regexp_extract(_col(url), URL_SEGMENT, 1)
    return F.when(seg != "", seg)


def log_scale(c: Column | str) -> Column:
    """Natural log; zero or negative input gives null."""
    x = _col(c).cast("double")
    return F.when(x > 0, F.log(x))


def decide_label(logits: Column) -> Column:
    """Class id from logits: argmax for several classes, ``z > 0`` for one logit."""
    many = F.array_position(logits, F.array_max(logits)) - 1
    return F.when(F.size(logits) == 1, (logits[0] > 0).cast("int")).otherwise(many.cast("int"))
