"""Joins of rows to a table of their groups, whatever share of the rows one group holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group is large if it holds more than one in so many rows, so there are never more large groups than this.
SHARE = 1000


def with_group(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` that have a group in ``groups``, with its columns.

    ``groups`` has one row for each ``key`` and in ``size`` the number of its
    rows. The large groups, SHARE at most, are broadcast, so their rows stay
    where they are. All others are dealt out by ``key``. A null key has no group.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * SHARE > total
    of_large = F.broadcast(groups.where(large))
    few = rows.join(of_large, key)
    rest = rows.join(of_large.select(key), key, "left_anti").join(groups.where(~large), key)
    return few.unionByName(rest)
