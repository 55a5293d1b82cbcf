"""Telling rows apart when some have no id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_id(doc_id: str, *content: str) -> Column:
    """An id that is never null: of a row without ``doc_id``, a hash of its ``content`` columns.

    Ids keep their order and their xxhash64, and come before all rows without one.
    """
    other = F.when(F.col(doc_id).isNull(), F.xxhash64(*content))
    return F.struct(other.alias("other"), F.col(doc_id).alias("id"))
