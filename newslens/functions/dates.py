"""Date and timestamp parsing that yields null, never an error, on bad text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newslens.functions.text import strip_ws

# Printed publication times: 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-ddTHH:mm:ss' with an
# optional ignored 'Z', and 'dd/MM/yyyy HH:mm'.
ISO_SPACE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_T = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$"
DAY_FIRST = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"

# Spanish month names, January to December, with the variant 'setiembre'.
SPANISH_MONTHS = {
    "enero": 1, "febrero": 2, "marzo": 3, "abril": 4, "mayo": 5, "junio": 6,
    "julio": 7, "agosto": 8, "septiembre": 9, "setiembre": 9, "octubre": 10,
    "noviembre": 11, "diciembre": 12,
}
SPANISH_DATE = r"^(\d{1,2}) +de +(\p{L}+) +de +(\d{4})$"


def _int(c: Column) -> Column:
    return c.cast("int")


def _timestamp(y, mo, d, h, mi, s) -> Column:
    valid = (h < 24) & (mi < 60) & (s < 60)
    return F.when(valid, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_published(c: Column | str) -> Column:
    """Raw publication text to ``timestamp_ntz``; other shapes and bad dates give null."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    iso = _timestamp(
        _int(F.substring(s, 1, 4)), _int(F.substring(s, 6, 2)), _int(F.substring(s, 9, 2)),
        _int(F.substring(s, 12, 2)), _int(F.substring(s, 15, 2)), _int(F.substring(s, 18, 2)),
    )
    day_first = _timestamp(
        _int(F.substring(s, 7, 4)), _int(F.substring(s, 4, 2)), _int(F.substring(s, 1, 2)),
        _int(F.substring(s, 12, 2)), _int(F.substring(s, 15, 2)), F.lit(0),
    )
    return (
        F.when(s.rlike(ISO_SPACE) | s.rlike(ISO_T), iso)
        .when(s.rlike(DAY_FIRST), day_first)
        .cast("timestamp_ntz")
    )


def parse_spanish_date(c: Column | str) -> Column:
    """'4 de octubre de 2019' (any case, repeated spaces) to a date; else null."""
    s = F.lower(strip_ws(F.col(c) if isinstance(c, str) else c))
    months = F.create_map(*[x for k, v in SPANISH_MONTHS.items() for x in (F.lit(k), F.lit(v))])
    day = _int(F.regexp_extract(s, SPANISH_DATE, 1))
    month = F.element_at(months, F.regexp_extract(s, SPANISH_DATE, 2))
    year = _int(F.regexp_extract(s, SPANISH_DATE, 3))
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(SPANISH_DATE) & month.isNotNull(), F.to_date(ts))


def compact_day(c: Column | str) -> Column:
    """Leading 'yyyyMMdd' of a text to a date; invalid or short text gives null."""
    s = F.substring(F.col(c) if isinstance(c, str) else c, 1, 8)
    ts = F.try_make_timestamp_ntz(
        _int(F.substring(s, 1, 4)), _int(F.substring(s, 5, 2)), _int(F.substring(s, 7, 2)),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return F.when(s.rlike(r"^\d{8}$"), F.to_date(ts))


def pageview_day(c: Column | str) -> Column:
    """Page-view timestamp 'yyyyMMddHH' to its day."""
    return compact_day(c)
