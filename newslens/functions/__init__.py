"""Column functions: tokens, sentences, URL parts and date parsing."""

from newslens.functions.dates import pageview_day, parse_published, parse_spanish_date
from newslens.functions.text import (
    TOKEN_PATTERN,
    decide_label,
    join_tokens,
    log_scale,
    normalize,
    sentences,
    strip_ws,
    terms,
    tokens,
    url_category,
)

__all__ = [
    "TOKEN_PATTERN",
    "decide_label",
    "join_tokens",
    "log_scale",
    "normalize",
    "pageview_day",
    "parse_published",
    "parse_spanish_date",
    "sentences",
    "strip_ws",
    "terms",
    "tokens",
    "url_category",
]
