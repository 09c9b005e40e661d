"""Joins in which a few keys may own most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str | list[str], total: int) -> DataFrame:
    """``rows`` with the columns of the one row that ``lookup`` has for each key (one or more columns).

    ``lookup`` also has ``n``, how many of at most ``total`` rows have the key. A key with
    more than one in ``HOT_KEYS`` of them is hot. There are fewer than ``HOT_KEYS`` such
    keys, so they are broadcast and their rows stay where they are; only the other rows are
    shuffled. Rows without a match, NULL keys included, are left out.
    """
    hot = F.col("n") > total / HOT_KEYS
    few = F.broadcast(lookup.where(hot).drop("n"))
    rest = rows.join(few.select(key), key, "left_anti").join(lookup.where(~hot).drop("n"), key)
    return rows.join(few, key).unionByName(rest)
